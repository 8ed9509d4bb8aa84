import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from spoolway.llm import plans
from spoolway.llm.cross_polytope import (
    CrossPolytopeSearch,
    CrossPolytopeHasher,
    hadamard_transform,
)
from spoolway.llm.exact_search import MTreeSearch
from spoolway.llm.mtree import MTree
from spoolway.llm.support.vectors import (
    MIN_WAVE_SIZE,
    TopKTracker,
    TileSearch,
    compare_all,
)
from spoolway.llm.support.workload import Workload
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTORS = [
    (900, None),
    (905, [1.0, None]),
    (910, [math.nan, 1.0]),
    (915, [-math.inf]),
    (None, [9.0, 9.0]),
]


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def make_edge_case_vectors():
    """Build vectors with widely varying norms, a third of them identical, plus low-dimensional, zero and empty ones."""
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(150, 10)) * rng.lognormal(size=(150, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist())) | {200: [2.0], 205: [0.0, -0.0], 210: []}


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        scores = dict.fromkeys(vectors.keys() - {query_id}, 0)
        for neighbour_id in scores:
            for x, y in zip(vectors[query_id], vectors[neighbour_id]):
                scores[neighbour_id] += x * y
        top_k = sorted(
            scores, key=lambda neighbour_id: (-scores[neighbour_id], neighbour_id)
        )[:k]
        yield from (
            (query_id, rank, neighbour_id, scores[neighbour_id])
            for rank, neighbour_id in enumerate(top_k, 1)
        )


def search(searcher, spark, rows):
    df = make_embeddings_df(spark, rows)
    return sorted(
        row[:4]
        for row in searcher.search(
            df, df.where("coalesce(vec_id, 0) % 5 = 0")
        ).collect()
    )


def recall(actual, expected):
    return len(
        {(row[0], *row[2:4]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("scale", [None, 2])
def test_mtree_search_is_exact_on_edge_cases_and_skewed_regions(crowded_spark, scale):
    vectors = make_edge_case_vectors()
    rows = [*vectors.items(), *INVALID_VECTORS, (5, vectors[5]), (10, [1e9])]
    if scale:
        vectors = {
            vec_id: [math.floor(scale * x) for x in vector]
            for vec_id, vector in vectors.items()
        }
    expected = list(
        brute_force_knn(vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 7)
    )
    assert (
        search(
            MTreeSearch(k=7, scale=scale, leaf_size=3, fanout=2), crowded_spark, rows
        )
        == expected
    )


def test_lsh_meets_recall_target_on_edge_cases_and_skewed_buckets(crowded_spark):
    vectors = make_edge_case_vectors()
    actual = search(
        CrossPolytopeSearch(k=7, tables=3),
        crowded_spark,
        [*vectors.items(), *INVALID_VECTORS, (5, vectors[5])],
    )
    nonzero_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if any(vector)
    }
    expected = list(
        brute_force_knn(
            nonzero_vectors,
            [vec_id for vec_id in nonzero_vectors if vec_id % 5 == 0],
            7,
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


@pytest.mark.parametrize("searcher", [MTreeSearch(), CrossPolytopeSearch(recall=0.1)])
@pytest.mark.parametrize("count", [0, 1, 6])
def test_returns_all_neighbours_when_fewer_than_k_rows(spark, searcher, count):
    vectors = {vec_id: [vec_id - 2.5, 1.0] for vec_id in range(count)}
    assert search(searcher, spark, list(vectors.items())) == list(
        brute_force_knn(vectors, range(0, count, 5), 20)
    )


def test_workload_caps_duplicate_rows_and_deduplicates_queries(spark):
    df = spark.range(3000).selectExpr("id", "array(IF(id % 3 = 0, -1, id)) AS vector")
    workload = Workload(df, df, k=4)
    assert sorted(row.id for row in workload.rows.where("id % 3 = 0").collect()) == [
        0,
        3,
        6,
        9,
        12,
    ]
    assert (workload.row_count, workload.query_count, workload.distinct_count) == (
        2005,
        3000,
        2001,
    )


@pytest.mark.parametrize(
    "searcher",
    [MTreeSearch(k=3), CrossPolytopeSearch(k=3, recall=1.0, sample_queries=400)],
)
def test_duplicate_queries_each_get_results_without_self_matches(spark, searcher):
    vectors = {
        vec_id: [3.0, 3.0] if vec_id % 7 else [math.sin(vec_id), math.cos(vec_id)]
        for vec_id in range(1600)
    }
    vectors = {
        vec_id: np.float32(vector).tolist() for vec_id, vector in vectors.items()
    }
    assert search(searcher, spark, list(vectors.items())) == list(
        brute_force_knn(vectors, range(0, 1600, 5), 3)
    )


def test_results_are_independent_of_wave_size(spark):
    vectors = dict(
        enumerate(np.random.default_rng(4).integers(-2, 3, (60, 3)).tolist())
    )
    results = []
    for wave_size in (1, 1000):
        session = spark.newSession()
        session.conf.set(MIN_WAVE_SIZE.key, wave_size)
        df = session.createDataFrame(vectors.items(), "id long, vector array<long>")
        indexed_df = df.selectExpr("*", "array(id % 7) AS buckets")
        queries_df = df.selectExpr("*", "sequence(0L, 6L) AS buckets")
        results.append(
            sorted(
                TileSearch(5, 3, len(vectors), "long")
                .best(indexed_df, queries_df)
                .collect()
            )
        )
    assert results[0] == results[1] and len(results[0]) == 300


@pytest.mark.parametrize("max_probes", [1024, 100])
def test_recall_holds_out_of_sample_with_fine_or_coarsened_buckets(spark, max_probes):
    matrix = np.random.default_rng(1).normal(size=(4000, 24)).astype(np.float32)
    searcher = CrossPolytopeSearch(
        bucket_rows=16, sample_queries=50, max_probes=max_probes
    )
    actual = search(searcher, spark, list(enumerate(matrix.tolist())))
    scores = matrix.astype(float) @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    kth_scores = np.sort(scores, axis=1)[:, -20]
    assert len(actual) == 16_000
    assert (
        0.9
        <= np.mean(
            [
                scores[query_id, neighbour_id] >= kth_scores[query_id]
                for query_id, _, neighbour_id, _ in actual
            ]
        )
        < 1
    )


def test_approximate_plan_returns_exact_scores_with_high_recall(spark, corpus_dir):
    vectors = dict(
        plans.read_table(spark, corpus_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = list(
        brute_force_knn(vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
    )
    actual = plans.approximate_neighbours(spark, corpus_dir).collect()
    assert (
        len(actual) == len(expected)
        and recall(actual, expected) >= actual[0].sample_recall >= 0.9
    )


def test_exact_plan_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{corpus_dir}/embeddings.parquet'"
        )
        expected = conn.execute(plans.EXACT_NEIGHBOURS_SQL).fetchall()
    assert sorted(plans.exact_neighbours(spark, corpus_dir).collect()) == sorted(
        expected
    )


def test_mtree_prunes_most_distance_computations_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    matrix = (centres / np.linalg.norm(centres, axis=1)[:, None]).repeat(
        100, 0
    ) + rng.normal(0, 0.005, (4000, 16))
    table = pa.table(
        {
            "id": np.arange(4000),
            "vector": matrix.tolist(),
            "floor": pa.nulls(4000, pa.float64()),
        }
    )
    pruned, exhaustive = (
        TopKTracker(table, table.take(np.arange(0, 4000, 40)), 16, 5) for _ in range(2)
    )
    distance_count = MTree(pruned.rows, leaf_size=16, fanout=16).search(pruned)
    compare_all(exhaustive)
    assert pruned.hits() == exhaustive.hits() and distance_count < 0.15 * 100 * 4000


def test_hadamard_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)) * 4, signs)


def test_probes_start_at_assigned_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHasher(10, tables=2, buckets=256, seed=0)
    vectors = np.random.default_rng(3).normal(size=(20, 10))
    for assigned_buckets, probes in zip(
        hasher.homes(vectors), hasher.probes(vectors * 1e-200, 512)
    ):
        assert probes[0] in assigned_buckets and sorted(probes) == list(range(512))
