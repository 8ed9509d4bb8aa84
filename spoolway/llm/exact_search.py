"""Exact top-k search using an M-tree whose root page defines the Spark partitioning.

Each row is assigned to the region of its nearest pivot (routing object). A query first searches its own region
to get a lower bound: the score of its k-th hit. It then searches only the regions whose covering radius allows
a better score. Within each region, tasks build and search the lower levels of the tree.

Results are always exact, but the speedup depends on the data. Clustered vectors prune well, while uniformly
distributed high-dimensional vectors give no useful bounds and cost as much as a blocked scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import pinned, run_concurrently
from spoolway.llm.mtree import MTree, Sphere
from spoolway.llm.support.arrays import as_lists, as_struct, make_batched_udf
from spoolway.llm.support.frames import bounded_sample, materialize_with_cleanup
from spoolway.llm.support.vectors import TILE_SIZE, TopKTracker, TileSearch, as_matrix
from spoolway.llm.support.workload import Workload, select_valid_vectors
from spoolway.operators.batches import lengths_to_bounds

_MIN_REGIONS = 8
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class MTreeSearch:
    """Exact top-``k`` inner product search.

    If ``scale`` is set, each component x is first quantised to floor(scale * x), and scores are integers.
    The root page is broadcast and holds at most ``max_regions`` pivots sampled from the data.
    """

    k: int = 20
    scale: int | None = None
    leaf_size: int = 256
    fanout: int = 32
    max_regions: int = 4096
    id_col: str = "vec_id"
    vector_col: str = "embedding"

    def __post_init__(self) -> None:
        if min(self.k, self.leaf_size, self.max_regions) < 1 or self.fanout < 2:
            raise ValueError("all counts must be positive, and fanout at least 2")

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for the top k candidates, or all if fewer.

        Rows with the query's own id are excluded, and ties are broken by smallest id. Rows with a null id, a null
        vector, or a null or non-finite component are dropped; zero vectors are kept. Rows are deduplicated by id,
        keeping the vector that sorts first. Shorter vectors are zero-padded. An integer score that overflows
        64 bits raises an error. Other columns are ignored, and empty input produces no rows.
        """
        return materialize_with_cleanup(
            vectors.sparkSession, lambda: self._search(vectors, queries)
        )

    def _search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        workload = Workload(self._prepared(vectors), self._prepared(queries), self.k)
        tile_search = self._tile_search(workload)
        if not workload.row_count:
            return tile_search.exhaustive(workload.rows, workload.distinct_queries)

        root = self._root_page(workload)
        rows, queries = run_concurrently(
            vectors.sparkSession,
            lambda: pinned(root.routed(workload.rows, is_query=False)),
            lambda: pinned(root.routed(workload.distinct_queries, is_query=True)),
        )
        radii = dict(rows.groupBy(F.col("buckets")[0]).agg(F.max("distance")).collect())
        initial_hits = tile_search.best(rows, queries)
        remaining_regions = F.array_except(root.within_reach(radii), "buckets").alias(
            "buckets"
        )
        probes = pinned(
            tile_search.with_floors(queries, initial_hits).select(
                "id", "vector", remaining_regions
            )
        )
        return workload.answers(tile_search.best(rows, probes, initial_hits))

    def _root_page(self, workload: Workload) -> _RootPage:
        # Target half a tile per region, so that most regions fit in a single tile.
        target_regions = max(
            math.ceil(
                2 * workload.row_count / TILE_SIZE.get(workload.rows.sparkSession)
            ),
            _MIN_REGIONS,
        )
        pivots = bounded_sample(
            workload.rows,
            workload.row_count,
            min(target_regions, self.max_regions),
            "id",
        ).select("vector")
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        return _RootPage(
            pivots,
            Sphere(workload.rows.agg(F.max(squared_norm)).first()[0]),
            workload.width,
        )

    def _prepared(self, df: DataFrame) -> DataFrame:
        double_vector = F.col("vector").cast("array<double>")
        scale = self.scale
        vector = (
            double_vector
            if scale is None
            else F.transform(double_vector, lambda x: F.floor(scale * x))
        )
        return select_valid_vectors(
            df, self.id_col, self.vector_col, allow_zero=True
        ).withColumn("vector", vector)

    def _tile_search(self, workload: Workload) -> TileSearch:
        tree_params = (self.leaf_size, self.fanout)
        score_type = "double" if self.scale is None else "long"

        def search_tile(tracker: TopKTracker) -> None:
            MTree(tracker.rows, *tree_params).search(tracker)

        return TileSearch(
            workload.depth, workload.width, workload.row_count, score_type, search_tile
        )


class _RootPage:
    """The broadcast region pivots, which tasks compare with the ``vector`` of each row or query."""

    def __init__(self, pivots: DataFrame, sphere: Sphere, width: int):
        points = sphere.lift(
            np.unique(as_matrix(pivots.toArrow()["vector"], width), axis=0).astype(
                float
            )
        )
        self._points = pivots.sparkSession.sparkContext.broadcast(points)
        self._count = len(points)
        self._sphere, self._width = sphere, width

    def routed(self, df: DataFrame, is_query: bool) -> DataFrame:
        """Assign each vector to its nearest region (``buckets``) and add the ``distance`` to that region's pivot."""
        points = self._points
        sphere = self._sphere
        width = self._width

        def find_nearest_region(vectors: pa.Array) -> pa.Array:
            matrix = as_matrix(vectors, width).astype(float)
            if is_query:
                distances = sphere.from_queries(matrix, points.value)
            else:
                distances = sphere.between(sphere.lift(matrix), points.value)
            return as_struct(
                bucket=distances.argmin(axis=1), distance=distances.min(axis=1)
            )

        route = make_batched_udf(
            find_nearest_region, "bucket long, distance double", _ROWS_PER_BATCH
        )("vector")
        routed_df = df.withColumn("route", route)
        return routed_df.select(
            "id", "vector", F.array("route.bucket").alias("buckets"), "route.distance"
        )

    def within_reach(self, radii: dict[int, float]) -> Column:
        """Return the regions that may contain a row scoring at least the query's lower bound (``floor``)."""
        points = self._points
        sphere = self._sphere
        width = self._width
        covering_radii = np.array(
            [radii.get(region, -np.inf) for region in range(self._count)]
        )

        def find_candidate_regions(
            vectors: pa.Array, lower_bounds: pa.Array
        ) -> pa.Array:
            matrix = as_matrix(vectors, width).astype(float)
            search_radii = sphere.reach(
                matrix, lower_bounds.fill_null(-np.inf).to_numpy()
            )
            is_candidate = (
                sphere.from_queries(matrix, points.value) - covering_radii
                < search_radii[:, None]
            )
            return as_lists(
                lengths_to_bounds(is_candidate.sum(axis=1)),
                np.nonzero(is_candidate)[1].copy(),
            )

        return make_batched_udf(find_candidate_regions, "array<long>", _ROWS_PER_BATCH)(
            "vector", "floor"
        )
