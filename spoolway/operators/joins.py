"""Joins that mitigate data skew by salting hot keys.

Adaptive query execution (AQE) already splits a skewed join of two plain inputs. It does not when one side
comes directly from an aggregation on the join key, or when the skew is in the output of a many-to-many
join. These joins cover those two cases. A hot key's left rows are assigned to salt buckets by a hash of
``salt_columns``, and its right rows are replicated to every bucket. The join keys must have the same types
on both sides.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import pinned
from spoolway.settings import MIN_CHUNK_ROWS, is_small
from spoolway.tasks import get_task_count

# Caps the broadcast list of salted keys. The remaining keys are joined without salting.
_MAX_HOT_KEYS = 10_000
_MAX_UNIFORM_SALT_BUCKETS = 64


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys. Counts keys first to detect skew unless both sides are small."""
    keys = list(keys)
    if (is_small(left) and is_small(right)) or (
        hot_keys := _find_hot_keys(left, right, keys)
    ).isEmpty():
        return left.join(right, keys, how)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_key"), "left"
        ).fillna({"_shares": 1})

    return _join_with_salt(left, right, keys, salt_columns, how, with_bucket_count)


def lookup_join(
    df: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small and a salted join otherwise.

    The table must have at most one row per key and per stored source row.
    """
    if is_small(lookup_table):
        return df.join(F.broadcast(lookup_table), list(keys), how)
    return salted_join(df, lookup_table, keys, salt_columns, how)


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join. If both sides are small, salt every key, as the output can still be large."""
    if not (is_small(left) and is_small(right)):
        return salted_join(left, right, keys, salt_columns)
    num_buckets = F.lit(min(get_task_count(left), _MAX_UNIFORM_SALT_BUCKETS))
    return _join_with_salt(
        left,
        right,
        list(keys),
        salt_columns,
        "inner",
        lambda df: df.withColumn("_shares", num_buckets),
    )


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the join keys with the most output rows, and the number of salt buckets for each."""
    spark = left.sparkSession
    num_output_rows = F.expr("double(_rows) * coalesce(_others, 1)")
    num_buckets = F.least(
        num_output_rows / MIN_CHUNK_ROWS.get(spark),
        "_rows",
        F.lit(get_task_count(left)),
    )
    return pinned(
        left.groupBy(keys)
        .agg(F.count("*").alias("_rows"))
        .join(right.groupBy(keys).agg(F.count("*").alias("_others")), keys, "left")
        .where(num_buckets >= 2)
        .orderBy(F.desc(num_output_rows))
        .limit(_MAX_HOT_KEYS)
        .select(F.struct(*keys).alias("_key"), num_buckets.cast("int").alias("_shares"))
    )


def _join_with_salt(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_columns: Sequence[str],
    how: str,
    with_bucket_count: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    # Assign each of a key's salt buckets to its own partition. Hash partitioning would let buckets collide,
    # and AQE would coalesce them again based on their input size.
    num_partitions = max(get_task_count(left), get_task_count(right))
    partition_id = (
        F.pmod(F.hash(*keys) + F.col("_salt"), F.lit(num_partitions))
        .cast("int")
        .alias("_task")
    )

    def repartition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            with_bucket_count(df)
            .withColumn("_salt", salt)
            .select(*df.columns, partition_id)
            .repartitionById(num_partitions, "_task")
        )

    salted_left = repartition_by_salt(
        left, F.pmod(F.xxhash64(*salt_columns), "_shares")
    )
    replicated_right = repartition_by_salt(
        right, F.expr("explode(sequence(0L, _shares - 1))")
    )
    return salted_left.join(replicated_right.hint("merge"), [*keys, "_task"], how).drop(
        "_task"
    )
