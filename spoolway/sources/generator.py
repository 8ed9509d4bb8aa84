"""Generate numbered records as synthetic load for writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.tasks import repartition_work

# The text that precedes the number in each generated message.
MESSAGE_PREFIX = "This is tuple number "
_RUN_LENGTH = 10_000


def generate_records(
    sizes: DataFrame, size_column: str, record_range: range = range(1 << 62)
) -> DataFrame:
    """Generate records ``n`` = 0, 1, ... for each row of ``sizes``, taking the record count from ``size_column``.

    Only records within ``record_range`` are generated; ``streaming.pacing`` uses this for rate limiting.
    Generation is split into chunks and repartitioned, so one large count does not skew a single task.
    """
    key_columns = [name for name in sizes.columns if name != size_column]
    sizes = sizes.where(
        f"least({size_column}, {record_range.stop}L) > {record_range.start} AND {size_column} IS NOT NULL"
    )
    chunks = sizes.withColumn(
        size_column, F.least(size_column, F.lit(record_range.stop))
    ).selectExpr(
        "*",
        f"explode(sequence({record_range.start}L, {size_column} - 1, {_RUN_LENGTH}L)) AS _from",
    )
    records = repartition_work(chunks, *key_columns, "_from").selectExpr(
        *key_columns,
        f"explode(sequence(_from, least(_from + {_RUN_LENGTH}, {size_column}) - 1)) AS n",
    )
    message_expr = f"concat('{MESSAGE_PREFIX}', n) AS message"
    return records.selectExpr(
        "*", message_expr, "sqrt(n) AS n_root", "n * n AS n_square"
    )
