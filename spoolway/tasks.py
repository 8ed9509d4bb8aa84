"""Helpers for running file I/O inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spoolway.operators.batches import ArrowPass
from spoolway.settings import is_small

_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 256


def get_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to saturate the cluster with the work items in ``df``."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_small(df)
        else max(2 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_work(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition expensive work items, such as files, round-robin or by ``partition_cols``.

    These rows are tiny relative to the work they represent, so Spark would otherwise use too few tasks.
    """
    return df.repartition(get_task_count(df), *partition_cols)


def repartition_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate rows, then distribute them with ``repartition_work``.

    Partitions by a row hash because Spark would optimize away a second shuffle on the same columns and then
    coalesce the small partitions of the first.
    """
    return repartition_work(df.distinct(), F.xxhash64(*df.columns))


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    added_schema: str,
    keeps: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``func`` with the ``input_cols`` values of each row and emit one row per tuple it yields.

    The result has the ``keeps`` columns (all by default) followed by the columns of ``added_schema``.
    Output is emitted in Arrow batches of bounded size, regardless of how much one input row produces.
    """
    return build_flat_map_pass(df, func, input_cols, added_schema, keeps).result()


def build_flat_map_pass(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    added_schema: str,
    keeps: Sequence[str] | None = None,
) -> ArrowPass:
    """Like ``flat_map_rows``, but return an ``ArrowPass`` for chaining further steps on the same batches."""
    keeps = list(df.columns if keeps is None else keeps)
    added_fields = to_arrow_schema(StructType.fromDDL(added_schema))

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        index_array = pa.array(row_indices)
        passthrough_arrays = [batch[name].take(index_array) for name in keeps]
        added_arrays = [
            pa.array(values, field.type)
            for values, field in zip(zip(*results), added_fields)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + added_arrays, keeps + added_fields.names
        )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_bytes = [], [], 0
            for row_index, args in enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols))
            ):
                for result in func(*args):
                    row_indices.append(row_index)
                    results.append(result)
                    buffered_bytes += _ROW_OVERHEAD_BYTES + sum(
                        len(v) for v in result if isinstance(v, (str, bytes))
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return ArrowPass.over(df.select(*dict.fromkeys([*keeps, *input_cols]))).then(
        flat_map_batches, keeps, added_schema
    )


def run_for_effect(df: DataFrame) -> None:
    """Evaluate ``df`` for its file I/O side effects and discard the rows."""
    df.write.format("noop").mode("append").save()
