"""Timestamp arithmetic. All timestamps are timezone-naive and interpreted as UTC."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from spoolway.functions.paths import ColumnOrName

# Exceeds the interval between any two timestamps, but stays well below overflow when converted to microseconds.
_MAX_SECONDS = 1e12


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(dt: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{dt}'")


def epoch_micros(ts: ColumnOrName) -> Column:
    return F.timestamp_diff("MICROSECOND", timestamp(datetime(1970, 1, 1)), ts)


def seconds_as_micros(seconds: ColumnOrName) -> Column:
    """Convert ``seconds`` to whole microseconds using decimal arithmetic, rounding up."""
    decimal_seconds = F.least(seconds, F.lit(_MAX_SECONDS)).cast("decimal(26, 12)")
    return F.ceil(decimal_seconds * 1_000_000).cast("bigint")


def hour_start(ts: ColumnOrName) -> Column:
    return F.date_trunc("hour", ts).cast("timestamp_ntz")
