"""Data skew tests: a hot key with a third of the rows is split across tasks, and results match a sequential pass."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from spoolway.folders import workspace
from spoolway.operators.chunks import CHUNK_COLUMN
from spoolway.operators.components import connected_components
from spoolway.operators.deadlines import compute_deadline_triggers
from spoolway.operators.joins import fan_out_join, lookup_join, salted_join
from spoolway.operators.ordering import (
    OrderedFrame,
    count,
    next_value,
    preceding_max,
    previous_value,
    running_sum,
)
from spoolway.operators.spooling import load_spooled_pieces, spool_pieces
from spoolway.settings import MAX_CHUNK_ROWS
from tests.conftest import FINE_GRAINED_SETTINGS
from tests.helpers import assert_same_rows
from tests.test_query_shapes import get_query_plan

SCHEMA = "key string, seq bigint, value bigint"


def make_skewed_rows(seed, num_rows=900):
    """Generate rows with two hot keys (one null) and sequence values skewed toward the low end."""
    rng = random.Random(seed)
    keys = ["hot"] * 20 + [None] * 10 + [f"cold{number}" for number in range(30)]
    return [(rng.choice(keys), seq**6, rng.randrange(40)) for seq in range(num_rows)]


def group_by_key(rows):
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: (str(row[0]), row[1])), lambda r: r[0]
        )
    ]


def test_chunk_size_is_bounded_for_hot_keys(fine_spark):
    ordered = OrderedFrame.of(
        fine_spark.createDataFrame(make_skewed_rows(1), SCHEMA), ["key"], ["seq"]
    )
    max_chunk_size = (
        ordered.rows.groupBy(CHUNK_COLUMN, "key").count().agg(F.max("count")).first()[0]
    )
    assert (
        ordered.is_split and max_chunk_size <= 2 * FINE_GRAINED_SETTINGS[MAX_CHUNK_ROWS]
    )


def test_non_skewed_keys_are_not_split(fine_spark):
    assert not OrderedFrame.of(
        fine_spark.range(900).selectExpr("id % 100 AS key", "id"), ["key"], ["id"]
    ).is_split


def test_running_aggregates_span_chunk_boundaries(fine_spark):
    rows = make_skewed_rows(2)
    ordered = OrderedFrame.of(
        fine_spark.createDataFrame(rows + rows[::3], SCHEMA),
        ["key"],
        ["seq"],
        drop_repeats=True,
    )
    sparse_seq = F.expr("IF(value = 0, seq, NULL)")
    ordered = ordered.running(
        a=count(), b=running_sum("value"), c=preceding_max("value")
    )
    ordered = ordered.running(d=previous_value(sparse_seq), e=next_value("seq"))
    expected = [
        (
            *row,
            index + 1,
            sum(value for _, _, value in group[: index + 1]),
            max((value for _, _, value in group[:index]), default=None),
            max((seq for _, seq, value in group[:index] if value == 0), default=None),
            min((seq for _, seq, _ in group[index + 1 :]), default=None),
        )
        for group in group_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert_same_rows(ordered.result().collect(), expected)


def test_hot_row_is_deduplicated_before_shuffle(fine_spark):
    rows = make_skewed_rows(3, 300)
    df = fine_spark.createDataFrame(rows + rows[:1] * 150, SCHEMA)
    ordered = OrderedFrame.of(df, ["key"], ["seq"], drop_repeats=True)
    assert ordered.cuts.has_hot_row
    assert_same_rows(ordered.result().collect(), rows)


@pytest.mark.parametrize("span", [40, 150, 2500, 10**9])
@pytest.mark.parametrize("forced_below", [0, 1])
def test_dense_and_sparse_deadline_triggers_span_chunk_boundaries(
    fine_spark, span, forced_below
):
    rows, expected = [], []
    for group in group_by_key(make_skewed_rows(span)):
        deadline, trigger_count = 25, 0
        for (key, seq, value), running_total in zip(
            group, accumulate(row[2] for row in group)
        ):
            if triggered := running_total >= deadline or value < forced_below:
                deadline = running_total - value + span
                trigger_count = trigger_count + 1
            rows.append((key, seq, value, running_total))
            expected.append((key, seq, triggered, trigger_count, deadline))
    triggers = compute_deadline_triggers(
        OrderedFrame.of(
            fine_spark.createDataFrame(rows, SCHEMA + ", through bigint"),
            ["key"],
            ["seq"],
        ),
        reach=F.col("through"),
        renew=F.expr(f"through - value + {span}"),
        first_deadline=F.lit(25),
        forced=F.col("value") < forced_below,
        keep=[],
    )
    assert_same_rows(triggers.result().drop(CHUNK_COLUMN).collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(fine_spark, how):
    left_df = fine_spark.createDataFrame(make_skewed_rows(4), SCHEMA)
    right_df = fine_spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold1", 3), (None, 4)], "key string, tag int"
    )
    joined_df = salted_join(left_df, right_df, ["key"], ["seq"], how)
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key", how).collect())
    key_partitions = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in key_partitions if row.key == "hot"}) > 1


def test_fan_out_join_distributes_output_across_partitions(spark):
    left_df = spark.range(300).selectExpr("0 AS key", "id")
    right_df = spark.range(300).selectExpr("0 AS key", "id AS tag")
    partition_sizes = (
        fan_out_join(left_df, right_df, ["key"], ["id"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) > 1 and sum(size for _, size in partition_sizes) == 90_000
    )


def test_spooling_replaces_large_payloads_with_references(fine_spark):
    payloads = [
        bytes([number]) * size
        for number, size in enumerate([0, 1, 500, 2, 70, 9000] * 9)
    ]
    pieces_df = fine_spark.createDataFrame(
        list(enumerate(payloads)), "seq int, data binary"
    )
    with workspace(fine_spark):
        spooled_pieces = [
            row.asDict(recursive=True) for row in spool_pieces(pieces_df).collect()
        ]
        assert max(len(piece["data"] or b"") for piece in spooled_pieces) == 2
        assert [
            piece["data"] for piece in load_spooled_pieces(spooled_pieces)
        ] == payloads


def test_lookup_join_broadcasts_small_table_and_salts_large_table(spark, fine_spark):
    for session, join_strategy in (
        (spark, "BroadcastHashJoin"),
        (fine_spark, "SortMergeJoin"),
    ):
        df = session.range(900).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
        lookup_df = session.range(-1, 9).toDF("key")
        joined_df = lookup_join(df, lookup_df, ["key"], ["id"], "inner").withColumn(
            "task", F.spark_partition_id()
        )
        hot_key_partitions = [row.task for row in joined_df.collect() if row.key < 0]
        assert (
            len(hot_key_partitions) == 300
            and len(set(hot_key_partitions)) > 1
            and join_strategy in get_query_plan(joined_df)
        )


def test_connected_components_handles_chain_and_star_graphs(fine_spark):
    edges = [
        *pairwise(range(3000)),
        *((-1, -leaf) for leaf in range(2, 2000)),
        (9000, 9001),
        (9001, 9000),
    ]
    labels_df = connected_components(
        fine_spark.createDataFrame(edges, "a long, b long").repartition(7)
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(range(-1999, 0)),
        list(range(3000)),
        [9000, 9001],
    ]
