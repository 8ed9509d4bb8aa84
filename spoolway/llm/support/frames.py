"""DataFrame helpers for handling pass-through columns, null ids and skewed keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics, pinned, materialize_result

LAST_ID = (1 << 63) - 1

_MIN_ROWS_PER_SALT = 256
_MAX_SALTED_KEYS = 250_000
_MAX_BITMAP_WORDS = 1 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TEXT_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 128,
}


def limit_text_batch_size(spark: SparkSession) -> None:
    """Reduce the session's Parquet reader and Arrow batch sizes, unless they are already configured.

    Spark's defaults suit narrow rows. A batch of documents takes tens of megabytes in each of the JVM heap,
    the Arrow buffers and the Python worker, and executors retain much of that memory between jobs.
    The settings are not restored, because DataFrames are evaluated lazily after the operator returns.
    They do not affect results.
    """
    for key, size in _TEXT_BATCH_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def dedup_priority(id_col: str) -> Column:
    """Return the sort key that decides which document keeps duplicated content: ascending id, nulls last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))


def with_derived(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row and add the columns derived from it, replacing any of the same name."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def bounded_sample(
    df: DataFrame, row_count: int, limit: int, *hash_cols: str
) -> DataFrame:
    """Sample at most ``limit`` of ``row_count`` rows by hashing ``hash_cols``, independently of partitioning.

    A prefilter keeps about twice ``limit`` rows, which bounds the input of the task that makes the final selection.
    """
    sample_hash = F.xxhash64(*hash_cols)
    return (
        df.where(F.pmod(sample_hash, F.lit(max(row_count, 1))) < 2 * limit + 64)
        .orderBy(sample_hash, *hash_cols)
        .limit(limit)
    )


def split_by_candidate_keys(
    df: DataFrame, key: Column, candidate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``candidate_keys`` and those whose key definitely is not.

    ``candidate_keys`` is a materialized single-column table. Rows in the second result can skip the shuffle
    join with it. Membership is tested with a broadcast bitmap of at most 2^20 64-bit words, which allows
    false positives. If there are too many keys for the bitmap to be selective, all rows go to the first result.
    """
    num_keys = candidate_keys.count()
    if num_keys > _MAX_BITMAP_WORDS * 32:
        return df, df.limit(0)
    num_words = min(num_keys // 4 + 1, _MAX_BITMAP_WORDS)
    word_col = temp_column_name()
    bits_col = temp_column_name()

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        mask = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftrightunsigned(hashed, 58).cast("int"),
        )
        return F.pmod(hashed, F.lit(num_words)), mask

    word_index, bit_mask = get_bit_position(F.col("key"))
    bitmap = pinned(
        candidate_keys.toDF("key")
        .groupBy(word_index.alias(word_col))
        .agg(F.bit_or(bit_mask).alias(bits_col))
    )
    word_index, bit_mask = get_bit_position(key)
    joined = df.join(F.broadcast(bitmap), word_index == F.col(word_col), "left")
    is_set = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.where(is_set).drop(word_col, bits_col), joined.where(~is_set).drop(
        word_col, bits_col
    )


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    salt_by: str,
    *,
    is_sparse: bool = False,
) -> DataFrame:
    """Inner join ``df`` with ``groups``, which has one row per ``join_key`` and includes the group's ``size``.

    Large groups are salted with a hash of ``salt_by``, and their summary row is replicated for each salt.
    The target row count per salt is at least 1/250,000 of the total, which bounds the broadcast table of
    skewed keys. Set ``is_sparse`` to prefilter ``df`` when most of its rows have no matching group.
    """
    groups, total_rows, max_group_size = save_with_metrics(
        groups, "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    )
    rows_per_salt = max(_MIN_ROWS_PER_SALT, total_rows // _MAX_SALTED_KEYS)
    if is_sparse and total_rows:
        df, _ = split_by_candidate_keys(df, F.col(join_key), groups.select(join_key))
    if max_group_size <= rows_per_salt:
        return (df if total_rows else df.limit(0)).join(groups.drop("size"), join_key)
    groups = groups.withColumn("shares", F.ceil(F.col("size") / rows_per_salt)).drop(
        "size"
    )
    skewed_keys = F.broadcast(groups.where("shares > 1").select(join_key, "shares"))
    salt = F.coalesce(F.pmod(F.xxhash64(salt_by), "shares"), F.lit(0))
    salted_df = (
        df.join(skewed_keys, join_key, "left").withColumn("salt", salt).drop("shares")
    )
    replicated_groups = groups.withColumn(
        "salt", F.expr("explode(sequence(0L, shares - 1))")
    ).drop("shares")
    return salted_df.join(replicated_groups, [join_key, "salt"]).drop("salt")


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job and keep only its result, materialized as a table in shared storage.

    Each step writes a table, so its shuffle files are deleted immediately instead of at the next JVM garbage
    collection. Peak disk usage then depends on the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_result(spark, build)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
