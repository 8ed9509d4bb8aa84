"""Skew handling: detect hot keys and compute range boundaries that split each into chunks of consecutive rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.settings import estimate_rows_per_task

CHUNK_COLUMN = "_chunk"
# Caps the sample size, the number of boundaries and any per-chunk broadcast data. Larger inputs get larger chunks.
MAX_CHUNKS = 50_000
_SAMPLES_PER_CHUNK = 4
# Chunks are much smaller than a task's input, so that they hash-partition evenly and sort in cache.
_CHUNKS_PER_SHARE = 16
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class ChunkBoundaries:
    """Precomputed chunk boundaries. A row's chunk depends only on the row, so it is stable across task retries.

    ``levels`` stores the sorted (key, position) boundaries as a binary search tree, one array per depth.
    ``has_hot_row`` is true if the duplicates of a single (key, position) would overload a task.
    """

    place: Column
    levels: tuple[Column, ...]
    key_hash: Column
    is_hot: Column
    has_hot_row: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``_chunk`` id. For hot keys, ids are positive, unique per chunk, and increase with the sort order.

        Every other key forms a single chunk whose id is a negative hash, which gives the sort a cheap
        leading column for comparing keys.
        """
        df = df.withColumns({"_cut_place": self.place, CHUNK_COLUMN: F.lit(0)})
        for boundaries in self.levels:
            branch_bit = F.when(
                F.get(boundaries, CHUNK_COLUMN) <= F.col("_cut_place"), 1
            ).otherwise(0)
            df = df.withColumn(CHUNK_COLUMN, F.shiftleft(CHUNK_COLUMN, 1) + branch_bit)
        unsplit_chunk_id = -1 - F.shiftrightunsigned(self.key_hash, 33).cast("int")
        return df.withColumn(
            CHUNK_COLUMN,
            F.when(self.is_hot, F.col(CHUNK_COLUMN)).otherwise(unsplit_chunk_id),
        ).drop("_cut_place")


def find_chunk_boundaries(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column | None = None,
) -> ChunkBoundaries | None:
    """Estimate chunk boundaries from a sample. Return None if no key exceeds about twice the rows per task.

    Sampling only affects load balancing. Results are the same for any choice of boundaries.
    """
    total_size = (
        df.count() if weight is None else int(df.agg(F.sum(weight)).first()[0] or 0)
    )
    rows_per_task = estimate_rows_per_task(df, total_size)
    if total_size <= 2 * rows_per_task:
        return None

    max_samples = MAX_CHUNKS * _SAMPLES_PER_CHUNK
    sample_rate = min(
        _CHUNKS_PER_SHARE * _SAMPLES_PER_CHUNK / rows_per_task,
        0.9 * max_samples / total_size,
        1.0,
    )
    key_hash = f"xxhash64({', '.join(key_cols)})"
    sort_key = F.struct(
        F.struct(*key_cols).alias("key"), F.struct(*order_cols).alias("position")
    )
    num_draws = F.floor(
        (F.lit(1) if weight is None else weight) * sample_rate + F.rand(0)
    ).cast("int")
    sample = (
        df.select(
            F.struct(sort_key.alias("place"), F.expr(key_hash).alias("hash")).alias(
                "item"
            ),
            num_draws.alias("draws"),
        )
        .where("draws > 0")
        .select(F.explode(F.array_repeat("item", "draws")).alias("item"))
        .limit(max_samples)
    )
    sorted_samples = json.loads(
        sample.agg(
            F.to_json(F.sort_array(F.collect_list("item")), _JSON_OPTIONS)
        ).first()[0]
    )

    samples_per_task = max(rows_per_task * sample_rate, _SAMPLES_PER_CHUNK)
    boundaries = []
    hot_hashes = []
    has_hot_row = False
    for (key, hash_value), items in groupby(
        sorted_samples, lambda item: (item["place"]["key"], item["hash"])
    ):
        sort_values = [item["place"] for item in items]
        if len(sort_values) >= 2 * samples_per_task:
            # A boundary with no position sorts before all rows of its key, so it starts the key's first chunk.
            boundaries += [
                {"key": key},
                *sort_values[
                    _SAMPLES_PER_CHUNK : 1 - _SAMPLES_PER_CHUNK : _SAMPLES_PER_CHUNK
                ],
            ]
            hot_hashes.append(f"{hash_value}L")
            has_hot_row |= any(
                len(list(duplicates)) >= samples_per_task
                for _, duplicates in groupby(sort_values)
            )
    if not boundaries:
        return None
    boundary_type = sample.schema["item"].dataType["place"].dataType.simpleString()
    is_hot = F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})")
    return ChunkBoundaries(
        sort_key,
        _build_search_tree(boundaries, boundary_type),
        F.expr(key_hash),
        is_hot,
        has_hot_row,
    )


def _build_search_tree(
    boundaries: list[dict], boundary_type: str
) -> tuple[Column, ...]:
    """Build constant arrays for a binary search that compiles to one comparison per level."""
    strides = (1 << depth for depth in range(len(boundaries).bit_length(), 0, -1))
    levels = (json.dumps(boundaries[stride // 2 - 1 :: stride]) for stride in strides)
    return tuple(
        F.from_json(F.lit(level), f"array<{boundary_type}>", _JSON_OPTIONS)
        for level in levels
    )
