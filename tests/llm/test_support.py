import operator
import random
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spoolway.llm.support.buckets import Buckets
from spoolway.llm.support.expressions import running
from spoolway.llm.support.frames import (
    bounded_sample,
    salted_join_groups,
    materialize_with_cleanup,
    split_by_candidate_keys,
)
from spoolway.llm.support.words import Shingler, Words
from spoolway.operators.components import connected_components
from tests.llm.corpus import components, words_of


def collect_components(labels_df):
    return {
        frozenset(nodes)
        for _, nodes in labels_df.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    }


def test_skewed_bucket_preserves_edges_across_blocks(crowded_spark):
    nodes = random.Random(1).sample(range(400), 120)
    postings_df = crowded_spark.createDataFrame(
        [(7, node, 1) for node in nodes], "bucket long, node long, weight int"
    )

    def compute_adjacency(values):
        assert len(values) < 30
        return np.abs(values.to_numpy()[:, None] - values.to_numpy()) <= 3

    expected = components(nodes, lambda left, right: abs(left - right) <= 3).values()
    assert collect_components(Buckets(postings_df).components(compute_adjacency)) == {
        frozenset(members) for members in expected if len(members) > 1
    }


def test_salted_join_spreads_skewed_key_across_partitions(crowded_spark):
    df = crowded_spark.range(30_000).selectExpr("id", "IF(id % 3 > 0, -1, id) AS key")
    groups_df = df.groupBy("key").agg(
        F.count("*").alias("size"), F.min("id").alias("least")
    )
    joined_df = salted_join_groups(df, groups_df, "key", "id").where(
        "least = IF(key < 0, 1, id)"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000


def test_candidate_split_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 50)
    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in split_by_candidate_keys(df, F.col("id"), keys_df)
    )
    assert (
        candidate_ids >= set(range(0, 20_000, 50))
        and len(candidate_ids) < 2000
        and len(unmatched_ids) == 20_000 - len(candidate_ids)
    )


def test_materialize_removes_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("spoolway/*"))
    labels_df = materialize_with_cleanup(
        spark, lambda: connected_components(spark.range(50).selectExpr("id", "id + 1"))
    )
    assert (
        len(set(checkpoint_dir.glob("spoolway/*")) - existing_paths) == 1
        and labels_df.count() == 51
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(
            spark.range(0, 5000, 1, num_partitions), 5000, 40, "id"
        ).collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 40


def test_running_totals(spark):
    arrays = [list(range(size)) for size in range(20)]
    df = spark.createDataFrame([(array,) for array in arrays], "array array<int>")
    totals = df.select(running(F.col("array"), operator.add)).collect()
    assert [row[0] for row in totals] == [list(accumulate(array)) for array in arrays]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from([*"aAéÉ\0 \n\v", "abcdefgh"])).map("".join)
    )
)
def test_bigram_hashes_match_iff_bigrams_are_equal(texts):
    words = Words(pa.array(["", *texts], pa.binary()))
    assert np.diff(words.text_bounds)[1:].tolist() == [
        len(words_of(text)) for text in texts
    ]
    bigrams = list(pairwise(word for text in texts for word in words_of(text)))
    hashes = Shingler(words.hashes()).shingles(2).tolist()
    assert (
        len(set(bigrams))
        == len(set(hashes))
        == len(set(zip(bigrams, hashes, strict=True)))
    )
