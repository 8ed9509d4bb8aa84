"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

A document is split only if it is longer than a sequence. Its pieces are hash-partitioned into shards of
bounded size, which avoids skew from a hot source or a large duplicate cluster. Within a shard, each piece goes
into the tightest bin that has room and no conflict. Pieces from the most frequent source are placed first,
since each needs its own bin anyway; the rest follow in descending size order and fill those bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics
from spoolway.llm.support.frames import limit_text_batch_size

_ITEM_COLUMNS = ["doc_id", "source", "cluster", "length"]
_PIECE_SCHEMA = "doc_id long, piece long, token_start long, n_tokens int, source string, cluster string"
_COPIES_PER_BATCH = 1 << 16
_BINS_PER_SHARD = 1 << 24


@dataclass(frozen=True)
class BestFitPacker:
    """Packs documents into bins of ``capacity`` tokens so that no two pieces in a bin share a source or cluster.

    Set ``source_col`` or ``cluster_col`` to None to disable that constraint. Each shard holds about
    ``shard_pieces`` pieces; larger shards pack slightly more tightly but take longer.
    """

    capacity: int = 2048
    shard_pieces: int = 4096
    id_col: str = "doc_id"
    length_col: str = "n_tokens"
    source_col: str | None = "source"
    cluster_col: str | None = "cluster"

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 1 <= self.shard_pieces <= _BINS_PER_SHARD // 2:
            raise ValueError(
                f"capacity must be positive, and shard_pieces between 1 and {_BINS_PER_SHARD // 2}"
            )

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece: ``bin_id``, ``bin_offset``, ``doc_id``, ``piece``, ``token_start``,
        ``n_tokens``, ``source`` and ``cluster``. Offsets and piece numbers are zero-based.

        Rows with a null, zero or negative length produce no pieces. A null source or cluster never conflicts,
        and a null id is packed like any other. Duplicate rows are all packed. Ties between equal-sized pieces
        are broken by id, and ties between equally tight bins go to the older bin, so the result does not
        depend on the partitioning. Other columns are ignored; empty input gives an empty result.
        """
        columns = (
            F.col(self.id_col).cast("long"),
            _label_column(self.source_col),
            _label_column(self.cluster_col),
        )
        items = (
            docs.select(*columns, F.col(self.length_col).cast("long"))
            .toDF(*_ITEM_COLUMNS)
            .where("length > 0")
        )
        items, total_pieces = save_with_metrics(
            items.groupBy(_ITEM_COLUMNS).agg(F.count("*").alias("copies")),
            f"coalesce(sum(copies * ceil(length / {self.capacity})), 0)",
        )
        shard = F.pmod(
            F.xxhash64(*_ITEM_COLUMNS, "copy", "piece"),
            F.lit(total_pieces // self.shard_pieces + 1),
        )
        capacity = self.capacity
        return (
            self._pieces(items)
            .select(
                shard.alias("shard"),
                "doc_id",
                "piece",
                "token_start",
                "n_tokens",
                "source",
                "cluster",
            )
            .groupBy("shard")
            .applyInArrow(
                lambda pieces: _pack_shard(pieces, capacity),
                f"bin_id long, bin_offset int, {_PIECE_SCHEMA}",
            )
        )

    def _pieces(self, items: DataFrame) -> DataFrame:
        return (
            items.withColumn(
                "first",
                F.expr(f"explode(sequence(0L, copies - 1, {_COPIES_PER_BATCH}))"),
            )
            .withColumn(
                "copy",
                F.expr(
                    f"explode(sequence(first, least(first + {_COPIES_PER_BATCH}, copies) - 1))"
                ),
            )
            .withColumn(
                "piece",
                F.expr(f"explode(sequence(0L, (length - 1) DIV {self.capacity}))"),
            )
            .withColumn("token_start", F.col("piece") * self.capacity)
            .withColumn(
                "n_tokens", F.expr(f"int(least(length - token_start, {self.capacity}))")
            )
        )


def pack_documents(
    docs: DataFrame, count_tokens: Callable[[Column], Column], capacity: int = 2048
) -> DataFrame:
    """Pack rows of ``doc_id``, ``text`` and ``source``, treating identical texts as one duplicate cluster."""
    limit_text_batch_size(docs.sparkSession)
    cluster = F.md5("text").alias("cluster")
    n_tokens = count_tokens(F.col("text")).alias("n_tokens")
    return BestFitPacker(capacity).pack(
        docs.select("doc_id", "source", cluster, n_tokens)
    )


def assemble_sequences(placements: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build each bin's token sequence from ``tokens``, which has one row of ``ids`` per ``doc_id``.

    Returns ``bin_id``, the sequence's ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces, from which a
    trainer builds its attention mask. Pieces with no matching row in ``tokens`` are dropped.
    """
    doc_placements = F.collect_list(
        F.struct("bin_id", "bin_offset", "token_start", "n_tokens")
    ).alias("places")
    piece = F.struct(
        "bin_offset",
        "doc_id",
        F.expr("slice(ids, int(token_start) + 1, n_tokens)").alias("ids"),
    )
    return (
        tokens.select("doc_id", "ids")
        .join(placements.groupBy("doc_id").agg(doc_placements), "doc_id")
        .select("doc_id", "ids", F.inline("places"))
        .groupBy("bin_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .selectExpr(
            "bin_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.bin_offset AS offsets",
        )
    )


def best_fit(
    sizes: Sequence[int], conflict_bitmaps: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Return each item's bin index and offset within that bin. Items conflict if their bitmaps share a bit."""
    bins_by_residual: list[tuple[int, int]] = []
    bin_bitmaps: list[int] = []
    placements = []
    for size, bitmap in zip(sizes, conflict_bitmaps):
        for i in range(bisect_left(bins_by_residual, (size, 0)), len(bins_by_residual)):
            if not bin_bitmaps[bins_by_residual[i][1]] & bitmap:
                residual, bin_idx = bins_by_residual.pop(i)
                break
        else:
            residual, bin_idx = capacity, len(bin_bitmaps)
            bin_bitmaps.append(0)
        bin_bitmaps[bin_idx] |= bitmap
        placements.append((bin_idx, capacity - residual))
        if residual > size:
            insort(bins_by_residual, (residual - size, bin_idx))
    return placements


def _label_column(name: str | None) -> Column:
    return (F.lit(None) if name is None else F.col(name)).cast("string")


def _encode_labels(labels: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode labels and return the codes and their counts. Null is encoded as 0 and is not counted."""
    codes = (
        labels.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    return codes, np.bincount(codes, codes > 0)


def _build_conflict_bitmaps(labels: pa.ChunkedArray, first_bit: int) -> list[int]:
    """Assign one bit to each label that occurs more than once. Unique labels cannot conflict and get no bit."""
    codes, counts = _encode_labels(labels)
    is_shared = counts > 1
    bits = np.cumsum(is_shared) - is_shared + first_bit
    return [
        shared << bit
        for shared, bit in zip(is_shared[codes].tolist(), bits[codes].tolist())
    ]


def _pack_shard(pieces: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tie_breakers])
    codes, counts = _encode_labels(pieces["source"])
    pieces = pieces.take(
        np.argsort((codes != counts.argmax()) | (counts.max() < 2), kind="stable")
    )
    source_bitmaps = _build_conflict_bitmaps(pieces["source"], 0)
    cluster_bitmaps = _build_conflict_bitmaps(
        pieces["cluster"], max(source_bitmaps).bit_length()
    )
    conflict_bitmaps = [
        source | cluster for source, cluster in zip(source_bitmaps, cluster_bitmaps)
    ]
    bins, offsets = np.array(
        best_fit(pieces["n_tokens"].to_pylist(), conflict_bitmaps, capacity)
    ).T
    placements = pieces.drop_columns("shard").add_column(
        0, "bin_offset", pa.array(offsets, pa.int32())
    )
    return placements.add_column(
        0, "bin_id", pa.array(pieces["shard"][0].as_py() * _BINS_PER_SHARD + bins)
    )
