"""Shared vector search utilities: tiled search within buckets and top-k ranking."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spoolway.folders import Scratch, save_with_metrics, pinned
from spoolway.operators.batches import Batches
from spoolway.settings import Setting

# Approximate number of rows, and of queries, from one bucket that a task holds in memory at a time.
TILE_SIZE = Setting("spark.spoolway.llm.tileSize", 8192)
# Each wave of tiles shuffles about twice as many vectors as there are rows, with this as the lower bound.
MIN_WAVE_SIZE = Setting("spark.spoolway.llm.minWaveSize", 1 << 18)

_TILE_KEYS = ("bucket", "row_block", "probe_block")
_MAX_BROADCAST_BUCKETS = 250_000
_PAIRS_PER_BATCH = 1 << 19
_PRODUCTS_PER_BATCH = 1 << 20
# A conservative bound on the rounding error of a matrix product, relative to the norms of the two vectors.
_ROUNDING_TOLERANCE = 1e-11


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of an int64 or float64 matrix, zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros(
        (len(vectors), width),
        np.int64 if pa.types.is_integer(vectors.type.value_type) else float,
    )
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


class TopKTracker:
    """Tracks the top ``k`` rows by inner product for each query in a tile.

    A matrix product selects candidate pairs, with a margin for rounding error. Candidates are then rescored
    by sequential summation, so identical vectors tie exactly regardless of position and integers stay exact.
    ``floors`` holds the minimum score a row needs to enter each query's top k.
    """

    def __init__(self, rows: pa.Table, probes: pa.Table, width: int, k: int):
        self._row_ids = rows["id"].to_numpy()
        self._query_ids = probes["id"].to_numpy()
        self._exact_rows = as_matrix(rows["vector"], width)
        self._exact_queries = as_matrix(probes["vector"], width)
        self.rows, self.queries = np.asarray(self._exact_rows, float), np.asarray(
            self._exact_queries, float
        )
        self.floors = probes["floor"].fill_null(-np.inf).to_numpy().copy()
        self._margins = (
            _ROUNDING_TOLERANCE
            * np.linalg.norm(self.queries, axis=1)
            * np.linalg.norm(self.rows, axis=1).max()
        )
        self._k = k
        self._held = np.zeros((len(probes), k), bool)
        self._ids = np.zeros((len(probes), k), np.int64)
        self._scores = np.zeros((len(probes), k), self._exact_rows.dtype)

    def offer(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Score ``queries`` against ``rows`` and update the top k. Both are arrays of indices into the tile."""
        vectors = self.rows[rows].T
        ids = self._row_ids[rows]
        batch_size = max(_PAIRS_PER_BATCH // len(rows), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            approx_scores = self.queries[batch] @ vectors
            thresholds = self.floors[batch]
            if len(rows) > self._k:
                exceeds_k = (
                    np.count_nonzero(approx_scores >= thresholds[:, None], axis=1)
                    > self._k
                )
                thresholds[exceeds_k] = np.partition(
                    approx_scores[exceeds_k], -self._k, axis=1
                )[:, -self._k]
            query_idx, row_idx = np.nonzero(
                approx_scores >= (thresholds - self._margins[batch])[:, None]
            )
            if len(row_idx):
                if (
                    self._scores.dtype == np.int64
                    and np.abs(approx_scores[query_idx, row_idx]).max() >= 2.0**63
                ):
                    raise OverflowError("an inner product does not fit in 64 bits")
                self._admit(
                    batch[query_idx],
                    ids[row_idx],
                    self._exact_scores(batch[query_idx], rows[row_idx]),
                )

    def hits(self) -> pa.Table:
        query_ids = np.repeat(self._query_ids, self._held.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[self._held],
                "score": self._scores[self._held],
            }
        )

    def _exact_scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(rows), self._scores.dtype)
        batch_size = max(_PRODUCTS_PER_BATCH // self.rows.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] += (
                self._exact_queries[queries[batch]] * self._exact_rows[rows[batch]]
            ).cumsum(axis=1)[:, -1]
        return scores

    def _admit(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_queries = np.unique(queries)
        occupied = self._held[updated_queries]
        queries = np.concatenate(
            [queries, np.repeat(updated_queries, occupied.sum(axis=1))]
        )
        ids = np.concatenate([ids, self._ids[updated_queries][occupied]])
        scores = np.concatenate([scores, self._scores[updated_queries][occupied]])
        order = np.lexsort((ids, -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order = order[ranks < self._k]
        ranks = ranks[ranks < self._k]
        slots = queries[order], ranks
        self._held[slots], self._ids[slots], self._scores[slots] = (
            True,
            ids[order],
            scores[order],
        )
        full_queries = updated_queries[self._held[updated_queries, -1]]
        self.floors[full_queries] = np.maximum(
            self.floors[full_queries], self._scores[full_queries, -1]
        )


def compare_all(leaders: TopKTracker) -> None:
    leaders.offer(np.arange(len(leaders.queries)), np.arange(len(leaders.rows)))


@dataclass(frozen=True)
class TileSearch:
    """Finds each query's top ``k`` rows among those that share a bucket with it.

    A bucket with too many rows or probes is partitioned into tiles along both dimensions, so no task has to
    load an entire skewed bucket. ``explore`` selects which pairs to compare within a tile.

    Each vector is replicated to all of its tiles, so the shuffle can be many times the table's ``row_count``.
    Tiles are therefore processed in waves. Only one wave's shuffle files are on disk at a time, and each wave
    starts from the score thresholds reached by earlier waves.
    """

    k: int
    width: int
    row_count: int
    score_type: str
    explore: Callable[[TopKTracker], None] = compare_all

    @property
    def _hit_columns(self) -> str:
        return f"query_id long, vec_id long, score {self.score_type}"

    def best(
        self, rows: DataFrame, queries: DataFrame, ranked_hits: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``ranked`` hits as a materialized table, merged with any existing ``ranked_hits``.

        ``rows`` and ``queries`` are materialized tables with ``id``, ``vector`` and a ``buckets`` array.
        """
        grid, shuffle_size = _build_tile_grid(rows, queries)
        num_waves = max(
            math.ceil(
                shuffle_size
                / max(2 * self.row_count, MIN_WAVE_SIZE.get(rows.sparkSession))
            ),
            1,
        )

        def search_wave(wave: int, previous_hits: DataFrame | None) -> DataFrame:
            is_in_wave = F.pmod(F.xxhash64(*_TILE_KEYS), F.lit(num_waves)) == wave
            if previous_hits is None:
                return self.ranked(
                    self._hits(
                        rows, queries.withColumn("floor", F.lit(None)), grid, is_in_wave
                    )
                )
            hits = self._hits(
                rows, self.with_floors(queries, previous_hits), grid, is_in_wave
            )
            return self.ranked(previous_hits.drop("rank").unionByName(hits))

        with Scratch(rows.sparkSession) as scratch:
            for wave in range(num_waves - 1):
                ranked_hits = scratch.save(str(wave), search_wave(wave, ranked_hits))
                scratch.discard(lambda name, latest=wave: int(name) < latest)
            return pinned(search_wave(num_waves - 1, ranked_hits))

    def exhaustive(
        self, rows: DataFrame, queries: DataFrame, ranked_hits: DataFrame | None = None
    ) -> DataFrame:
        """Run ``best`` as a brute-force search, comparing each query with every row."""
        single_bucket_cols = "id", "vector", F.array(F.lit(0)).alias("buckets")
        return self.best(
            rows.select(*single_bucket_cols),
            queries.select(*single_bucket_cols),
            ranked_hits,
        )

    def scan(self, rows: DataFrame, queries: pa.Table) -> DataFrame:
        """Return the top hits per row batch for a small query set, which is sent to every task to avoid a shuffle."""
        k, width = self.k, self.width
        probes = queries.append_column("floor", pa.nulls(len(queries), pa.float64()))

        def search_batches(batches: Batches) -> Batches:
            for batch in filter(len, batches if len(probes) else ()):
                compare_all(tracker := TopKTracker(pa.table(batch), probes, width, k))
                yield from tracker.hits().to_batches()

        return rows.select("id", "vector").mapInArrow(search_batches, self._hit_columns)

    def ranked(self, hits: DataFrame) -> DataFrame:
        """Keep each query's top ``k`` distinct hits with a 1-based ``rank``, breaking ties by the smaller id."""
        rank = F.dense_rank().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return (
            hits.select("query_id", rank.alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= self.k)
            .distinct()
        )

    def with_floors(self, queries: DataFrame, ranked_hits: DataFrame) -> DataFrame:
        """Add ``floor``, the minimum score for a new hit: the k-th best so far, or null with fewer than k hits."""
        thresholds = ranked_hits.where(F.col("rank") == self.k).selectExpr(
            "query_id AS id", "double(score) AS floor"
        )
        return queries.join(thresholds, "id", "left")

    def _hits(
        self, rows: DataFrame, queries: DataFrame, grid: DataFrame, is_in_wave: Column
    ) -> DataFrame:
        """Return ``query_id``, ``vec_id`` and ``score`` for up to ``k`` hits per query in each tile of this wave."""
        k = self.k
        width = self.width
        explore = self.explore
        hit_schema = to_arrow_schema(StructType.fromDDL(self._hit_columns))

        def search_tile(tile_rows: pa.Table, tile_probes: pa.Table) -> pa.Table:
            if not len(tile_rows) or not len(tile_probes):
                return hit_schema.empty_table()
            tracker = TopKTracker(tile_rows, tile_probes, width, k)
            explore(tracker)
            return tracker.hits()

        threshold = F.col("floor").cast("double")
        row_tiles = _assign_tiles(
            rows, grid, _assign_block("row_blocks"), _explode_blocks("probe_blocks")
        ).where(is_in_wave)
        probe_tiles = _assign_tiles(
            queries,
            grid,
            _explode_blocks("row_blocks"),
            _assign_block("probe_blocks"),
            threshold,
        ).where(is_in_wave)
        return (
            row_tiles.groupBy(*_TILE_KEYS)
            .cogroup(probe_tiles.groupBy(*_TILE_KEYS))
            .applyInArrow(search_tile, self._hit_columns)
        )


def _build_tile_grid(rows: DataFrame, queries: DataFrame) -> tuple[DataFrame, int]:
    """Return the block counts of multi-tile buckets (broadcast if small) and the vector count across all tiles."""
    tile_size = TILE_SIZE.get(rows.sparkSession)
    bucket_expr = "explode(buckets) AS bucket"
    combined = rows.selectExpr(bucket_expr, "true AS is_row").union(
        queries.selectExpr(bucket_expr, "false AS is_row")
    )
    counts = combined.groupBy("bucket").agg(
        F.count_if("is_row").alias("n_rows"), F.expr("count_if(NOT is_row) AS probes")
    )
    block_exprs = (
        f"greatest(ceil(n_rows / {tile_size}), 1) AS row_blocks",
        f"greatest(ceil(probes / {tile_size}), 1) AS probe_blocks",
    )
    is_split = "row_blocks > 1 OR probe_blocks > 1"
    shuffle_size_expr = "sum(n_rows * probe_blocks + probes * row_blocks)"
    grid, num_split_buckets, shuffle_size = save_with_metrics(
        counts.selectExpr("*", *block_exprs),
        f"count_if({is_split})",
        f"coalesce({shuffle_size_expr}, 0)",
    )
    grid = grid.where(is_split).select("bucket", "row_blocks", "probe_blocks")
    return (
        F.broadcast(grid) if num_split_buckets <= _MAX_BROADCAST_BUCKETS else grid
    ), shuffle_size


def _assign_block(num_blocks_col: str) -> Column:
    return F.expr(f"pmod(xxhash64(id), coalesce({num_blocks_col}, 1))")


def _explode_blocks(num_blocks_col: str) -> Column:
    return F.expr(f"explode(sequence(0L, coalesce({num_blocks_col}, 1) - 1))")


def _assign_tiles(
    df: DataFrame,
    grid: DataFrame,
    row_block: Column,
    probe_block: Column,
    *extra_cols: Column,
) -> DataFrame:
    tile_cols = dict(zip(_TILE_KEYS, (F.col("bucket"), row_block, probe_block)))
    columns = [
        column.alias(name)
        for name, column in {
            **tile_cols,
            "id": F.col("id"),
            "vector": F.col("vector"),
        }.items()
    ]
    return (
        df.withColumn("bucket", F.explode("buckets"))
        .join(grid, "bucket", "left")
        .select(*columns, *extra_cols)
    )
