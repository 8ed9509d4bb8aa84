"""Validation and deduplication of vector search inputs, so that duplicate vectors cause no redundant work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics, run_concurrently
from spoolway.llm.support.frames import salted_join_groups, split_by_candidate_keys

_SIZE_AGGREGATES = "count(*)", "greatest(max(size(vector)), 1)"


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, allow_zero: bool
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null id and finite components, keeping the minimum vector per id."""
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_valid = F.col("id").isNotNull() & F.forall(
        "vector", lambda x: F.abs(x) < float("inf")
    )
    if not allow_zero:
        is_valid &= F.exists("vector", lambda x: x != 0)
    return vectors.where(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


class Workload:
    """The materialized, deduplicated inputs of a top-``k`` search that excludes self-matches.

    Identical queries share the same top ``depth`` = k + 1 rows, so only ``distinct_queries`` are searched, and
    ``answers`` removes each query's self-match afterwards. Identical rows tie, and ties go to the smaller id, so
    only the first ``depth`` duplicates can be hits and are kept in ``rows``. Neither step changes the results, and
    a group of duplicates costs at most ``depth`` rows and one query, regardless of its size.
    """

    def __init__(self, rows: DataFrame, queries: DataFrame, k: int):
        self.depth = k + 1
        dimensions = run_concurrently(
            rows.sparkSession,
            lambda: self._store_rows(rows),
            lambda: self._store_queries(queries),
        )
        self.width = max(dimensions)

    def answers(self, ranked_hits: DataFrame) -> DataFrame:
        """Expand the ranked hits of the distinct queries to all queries, excluding self-matches."""
        hits = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias(
            "hits"
        )
        hits_by_query = ranked_hits.groupBy(F.col("query_id").alias("id")).agg(hits)
        hits_by_query = hits_by_query.join(self.distinct_queries, "id").select(
            "digest", "size", "hits"
        )
        top_k_expr = (
            f"slice(filter(hits, hit -> hit.vec_id <> id), 1, {self.depth - 1})"
        )
        return (
            salted_join_groups(
                self.queries.select("id", "digest"), hits_by_query, "digest", "id"
            )
            .selectExpr("id AS query_id", f"posexplode({top_k_expr}) AS (place, hit)")
            .selectExpr("query_id", "place + 1 AS rank", "hit.vec_id", "hit.score")
        )

    def _store_rows(self, rows: DataFrame) -> int:
        self.rows, self.row_count, dimension = save_with_metrics(
            rows, *_SIZE_AGGREGATES
        )
        hash_counts = self.rows.groupBy(F.xxhash64("vector").alias("hash")).count()
        hot_hashes, has_hot_hashes = save_with_metrics(
            hash_counts.where(F.col("count") > self.depth).select("hash"),
            "count(*) > 0",
        )
        if has_hot_hashes:
            candidate_rows, other_rows = split_by_candidate_keys(
                self.rows, F.xxhash64("vector"), hot_hashes
            )
            # Spark applies this limit in each task before the shuffle, so a hot key is never shuffled in full.
            row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
            top_rows = (
                candidate_rows.withColumn("place", row_number)
                .where(F.col("place") <= self.depth)
                .drop("place")
            )
            self.rows, self.row_count = save_with_metrics(
                other_rows.union(top_rows), "count(*)"
            )
        return dimension

    def _store_queries(self, queries: DataFrame) -> int:
        self.queries, self.query_count, dimension = save_with_metrics(
            queries.withColumn("digest", _vector_digest()), *_SIZE_AGGREGATES
        )
        aggregates = (
            F.min("id").alias("id"),
            F.any_value("vector").alias("vector"),
            F.count("*").alias("size"),
        )
        self.distinct_queries, self.distinct_count = save_with_metrics(
            self.queries.groupBy("digest").agg(*aggregates), "count(*)"
        )
        return dimension


def _vector_digest() -> Column:
    """Return a 128-bit hash of the ``vector`` column."""
    return F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("low", "high"))
    )
