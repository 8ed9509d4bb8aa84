"""Approximate nearest neighbour search using multiprobe cross-polytope LSH.

Each vector is pseudo-randomly rotated using sign flips and fast Hadamard transforms, then hashed to its nearest
signed axis. Every row is assigned to one bucket per hash table. A query probes the buckets with the nearest
axes, and the resulting candidates are reranked by exact inner product.

The number of buckets grows with the dataset. The probe count is tuned to the minimum that reaches the
target recall on a sample of queries, whose true neighbours are found by brute force.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import pinned, run_concurrently
from spoolway.llm.support.arrays import as_lists, make_batched_udf
from spoolway.llm.support.frames import bounded_sample, materialize_with_cleanup
from spoolway.llm.support.vectors import TileSearch, as_matrix
from spoolway.llm.support.workload import Workload, select_valid_vectors

_ROTATION_ROUNDS = 3
# In fewer dimensions, sign flips and Hadamard transforms produce too few distinct rotations.
_MIN_DIMENSIONS = 16
_SCORES_PER_BATCH = 1 << 21


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    size, count = vectors.shape
    for level in range(size.bit_length() - 1):
        pairs = vectors.reshape(size >> (level + 1), 2, count << level)
        vectors = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return vectors.reshape(size, count) / math.sqrt(size)


class CrossPolytopeHasher:
    """Hash functions for ``tables`` hash tables, each with about ``buckets`` buckets and at least one full polytope.

    Each table concatenates enough polytope hashes to reach that bucket count; the last uses a subset of the axes.
    """

    def __init__(self, width: int, tables: int, buckets: float, seed: int):
        self.width = width
        self._dimensions = max(1 << (width - 1).bit_length(), _MIN_DIMENSIONS)
        polytope_bits = self._dimensions.bit_length()
        hash_bits = max(round(math.log2(max(buckets, 1))), polytope_bits)
        self._axes = [
            1 << (min(polytope_bits, hash_bits - used_bits) - 1)
            for used_bits in range(0, hash_bits, polytope_bits)
        ]
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self._dimensions, 1)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)
        self.bucket_count = tables << hash_bits
        self.is_coarsest = hash_bits == polytope_bits

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each hash table."""
        return np.concatenate(
            [buckets for buckets, _ in self._best_by_table(vectors, 1)], axis=1
        )

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's ``count`` highest-scoring buckets across all hash tables, best first."""
        batch_size = max(
            _SCORES_PER_BATCH // min(count * 2 * self._dimensions, self.bucket_count), 1
        )
        probe_batches = [np.empty((0, count), np.int64)]
        for start in range(0, len(vectors), batch_size):
            by_table = zip(
                *self._best_by_table(vectors[start : start + batch_size], count)
            )
            probe_batches.append(
                _select_top_buckets(
                    *(np.concatenate(parts, axis=1) for parts in by_table), count
                )[0]
            )
        return np.concatenate(probe_batches)

    def _best_by_table(
        self, vectors: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each table's top buckets and scores. A score sums the unit vector's projections on the bucket's signed axes."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self._dimensions, len(vectors)))
        unit_vectors[: self.width] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        for table, rotations in enumerate(self._signs):
            buckets = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1))
            for axis_count, rounds in zip(self._axes, rotations):
                rotated = unit_vectors
                for signs in rounds:
                    rotated = hadamard_transform(rotated * signs)
                projections = np.concatenate(
                    [rotated[:axis_count], -rotated[:axis_count]]
                ).T
                shape = len(vectors), buckets.shape[1] * 2 * axis_count
                buckets = (
                    buckets[:, :, None] * 2 * axis_count + np.arange(2 * axis_count)
                ).reshape(shape)
                buckets, scores = _select_top_buckets(
                    buckets,
                    (scores[:, :, None] + projections[:, None]).reshape(shape),
                    count,
                )
            yield buckets, scores


@dataclass(frozen=True)
class CrossPolytopeSearch:
    """Approximate top-``k`` inner product search with a target ``recall``.

    Every vector is indexed in ``tables`` hash tables with about ``bucket_rows`` rows per bucket. The probe count
    is tuned on at most ``sample_queries`` queries. If it would exceed ``max_probes``, larger buckets are used
    instead. Recall is then measured on a sample of the same size, using held-out queries where available.
    """

    k: int = 20
    recall: float = 0.96
    tables: int = 6
    bucket_rows: int = 1024
    sample_queries: int = 256
    max_probes: int = 1024
    seed: int = 1
    id_col: str = "vec_id"
    vector_col: str = "embedding"

    def __post_init__(self) -> None:
        counts = (
            self.k,
            self.tables,
            self.bucket_rows,
            self.sample_queries,
            self.max_probes,
        )
        if min(counts) < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "all counts must be positive, and recall must lie in (0, 1]"
            )

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, ``vec_id``, the exact ``score`` and the measured ``sample_recall``.

        Rows with the query's own id are excluded, and ties are broken by smallest id. Queries with fewer than
        ``k`` candidates fall back to a full scan. Rows with a null id, a null or zero vector, or a null or
        non-finite component are dropped. Rows are deduplicated by id, keeping the vector that sorts first.
        Shorter vectors are zero-padded. Other columns are ignored, and empty input produces no rows.
        """
        return materialize_with_cleanup(
            vectors.sparkSession, lambda: self._search(vectors, queries)
        )

    def _search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        workload = Workload(self._prepared(vectors), self._prepared(queries), self.k)
        tile_search = TileSearch(
            workload.depth, workload.width, workload.row_count, "double"
        )

        sample = bounded_sample(
            workload.queries, workload.query_count, 2 * self.sample_queries, "id"
        ).toArrow()
        ground_truth = replace(tile_search, k=self.k).ranked(
            tile_search.scan(workload.rows, sample).where("query_id <> vec_id")
        )
        neighbours = workload.rows.join(
            F.broadcast(pinned(ground_truth.selectExpr("query_id", "vec_id AS id"))),
            "id",
        ).toArrow()
        hasher, probe_count = self._fit(
            sample[: self.sample_queries],
            neighbours,
            workload.width,
            workload.row_count,
        )
        required_probes = _count_required_probes(
            hasher, sample[-self.sample_queries :], neighbours, probe_count
        )
        recall = (
            float(np.mean(required_probes <= probe_count))
            if len(required_probes)
            else 1.0
        )

        index, probes = run_concurrently(
            vectors.sparkSession,
            lambda: pinned(
                workload.rows.withColumn("buckets", _assign_buckets(hasher))
            ),
            lambda: pinned(
                workload.distinct_queries.withColumn(
                    "buckets", _assign_buckets(hasher, probe_count)
                )
            ),
        )
        hits = tile_search.best(index, probes)
        if (
            hits.where(F.col("rank") == workload.depth).count()
            < workload.distinct_count
        ):
            fallback_queries = pinned(
                tile_search.with_floors(workload.distinct_queries, hits).where(
                    "floor IS NULL"
                )
            )
            hits = tile_search.exhaustive(workload.rows, fallback_queries, hits)
        return workload.answers(hits).withColumn("sample_recall", F.lit(recall))

    def _prepared(self, df: DataFrame) -> DataFrame:
        """Select valid vectors. Keep single precision, which halves the shuffle size; cast other types to double."""
        valid_df = select_valid_vectors(
            df, self.id_col, self.vector_col, allow_zero=False
        )
        is_float32 = dict(valid_df.dtypes)["vector"] == "array<float>"
        return (
            valid_df
            if is_float32
            else valid_df.withColumn("vector", F.col("vector").cast("array<double>"))
        )

    def _fit(
        self, sample: pa.Table, neighbours: pa.Table, width: int, row_count: int
    ) -> tuple[CrossPolytopeHasher, int]:
        """Return the finest-grained hasher that reaches the target recall within the probe limit, and its probe count."""
        buckets = row_count / self.bucket_rows
        while True:
            hasher = CrossPolytopeHasher(width, self.tables, buckets, self.seed)
            limit = (
                hasher.bucket_count
                if hasher.is_coarsest
                else min(self.max_probes, hasher.bucket_count)
            )
            required_probes = np.sort(
                _count_required_probes(hasher, sample, neighbours, limit)
            )
            if (
                min_probes := (
                    required_probes[math.ceil(self.recall * len(required_probes)) - 1]
                    if len(required_probes)
                    else 1
                )
            ) <= limit:
                return hasher, int(min_probes)
            buckets /= 4


def _count_required_probes(
    hasher: CrossPolytopeHasher, sample: pa.Table, neighbours: pa.Table, limit: int
) -> np.ndarray:
    """Return the number of probes needed to find each neighbour of a sampled query, or infinity if over ``limit``."""
    neighbours = neighbours.filter(np.isin(neighbours["query_id"], sample["id"]))
    query_ids = neighbours["query_id"].to_numpy()
    neighbour_buckets = hasher.homes(as_matrix(neighbours["vector"], hasher.width))
    probe_sequences = hasher.probes(as_matrix(sample["vector"], hasher.width), limit)
    required_probes = np.full(len(query_ids), np.inf)
    for query_id, probes in zip(sample["id"].to_numpy(), probe_sequences):
        is_hit = (neighbour_buckets[query_ids == query_id, :, None] == probes).any(
            axis=1
        )
        required_probes[query_ids == query_id] = np.where(
            is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, np.inf
        )
    return required_probes


def _select_top_buckets(
    buckets: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = (
        scores.argmax(axis=1)[:, None]
        if count == 1
        else np.argsort(-scores, axis=1, kind="stable")[:, :count]
    )
    return np.take_along_axis(buckets, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )


def _assign_buckets(
    hasher: CrossPolytopeHasher, probe_count: int | None = None
) -> Column:
    """Return the buckets that ``vector`` hashes to, or the buckets to probe if ``probe_count`` is given."""

    def compute_buckets(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, hasher.width)
        buckets = (
            hasher.probes(matrix, probe_count) if probe_count else hasher.homes(matrix)
        )
        return as_lists(np.arange(len(buckets) + 1) * buckets.shape[1], buckets.ravel())

    return make_batched_udf(compute_buckets, "array<long>")("vector")
