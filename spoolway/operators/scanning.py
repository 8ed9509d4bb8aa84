"""Detect new and modified files in a log of directory polls.

A scan tracks one cursor per directory and emits the files that sort after it. The cursor is the greatest
(modification time, name) pair emitted so far, or just the time when ``by_name=False``. The pair also
catches a late-arriving file with the same modification time, provided that its name sorts later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import materialize_if_large
from spoolway.functions.paths import child
from spoolway.functions.times import epoch_micros, seconds_as_micros
from spoolway.operators.deadlines import compute_deadline_triggers
from spoolway.operators.joins import fan_out_join, lookup_join, salted_join
from spoolway.operators.ordering import OrderedFrame, count, next_value, preceding_max

DEFAULT_SLEEP_SECONDS = 5.0

_TIME_NAME_CURSOR = "struct(mtime_ms, entry_name)"
_INITIAL_TIME_NAME_CURSOR = "struct(0L AS mtime_ms, '' AS entry_name)"
# For equal modification times the earlier poll ranks higher, so only files from that poll can match the watermark.
_TIME_WATERMARK = (
    "struct(mtime_ms, TIMESTAMP_NTZ '1970-01-01' - polled_at AS earliness)"
)
_EMISSION_CURSOR_EXPRS = (
    "mtime_ms AS last_mtime_ms",
    "entry_name AS last_name",
    "emit_no AS emitted",
)


def file_versions(listings: DataFrame) -> DataFrame:
    """Return one row per file and modification time, keeping the first poll since no later one could emit it."""
    return (
        listings.where("NOT is_dir")
        .groupBy("dir_path", "entry_name", "mtime_ms")
        .agg(
            F.expr("min(polled_at) AS polled_at"),
            F.expr("min_by(byte_length, polled_at) AS byte_length"),
        )
    )


def _order_by_poll(versions: DataFrame) -> OrderedFrame:
    """Order by poll, then by cursor value, so only earlier polls can put the running maximum ahead of a file."""
    return OrderedFrame.of(
        versions, ["dir_path"], ["polled_at", "mtime_ms", "entry_name"], pin=True
    )


def _with_cursor(df: DataFrame, cursors: DataFrame | None) -> DataFrame:
    defaults = {"last_mtime_ms": 0, "last_name": "", "emitted": 0}
    if cursors is None:
        return df.selectExpr(
            "*", "0L AS last_mtime_ms", "'' AS last_name", "0L AS emitted"
        )
    return lookup_join(
        df, cursors.select("dir_path", *defaults), ["dir_path"], df.columns
    ).fillna(defaults)


def filter_after_cursors(
    files: DataFrame, cursors: DataFrame | None, by_name: bool
) -> DataFrame:
    """Return the files that sort after their directory's stored cursor, with the cursor columns attached."""
    predicate = (
        f"{_TIME_NAME_CURSOR} > struct(last_mtime_ms, last_name)"
        if by_name
        else "mtime_ms > last_mtime_ms"
    )
    return _with_cursor(files, cursors).where(predicate)


def scan(
    listings: DataFrame, *, by_name: bool = True, cursors: DataFrame | None = None
) -> DataFrame:
    """Return the files that the polls emit, numbered per directory by ``emit_no``.

    Pass stored ``cursors`` (dir_path, last_mtime_ms, last_name, emitted) to resume an earlier scan.
    """
    return (
        _order_by_poll(filter_after_cursors(file_versions(listings), cursors, by_name))
        .with_columns(_mark=_TIME_NAME_CURSOR if by_name else _TIME_WATERMARK)
        .running(_cursor=preceding_max("_mark"))
        .where("_cursor IS NULL OR _mark >= _cursor")
        .running(emit_no=count())
        .with_columns(
            emit_no="emitted + emit_no", file_path=child("dir_path", "entry_name")
        )
        .rows.select(
            "dir_path",
            "emit_no",
            "polled_at",
            "entry_name",
            "file_path",
            "mtime_ms",
            "byte_length",
        )
    )


def advance_cursors(cursors: DataFrame | None, emissions: DataFrame) -> DataFrame:
    """Return the latest cursor for each directory, given the previous cursors and the files emitted since."""
    new_cursors = emissions.selectExpr("dir_path", *_EMISSION_CURSOR_EXPRS)
    all_cursors = new_cursors if cursors is None else new_cursors.unionByName(cursors)
    latest_cursor = F.expr("max(struct(last_mtime_ms, last_name, emitted)) AS cursor")
    return (
        all_cursors.groupBy("dir_path")
        .agg(latest_cursor)
        .select("dir_path", "cursor.*")
    )


def build_poll_checkpoints(
    polls: DataFrame, emissions: DataFrame, cursors: DataFrame | None = None
) -> DataFrame:
    """Return the ``emitted_count`` and resulting cursor for each of the ``polls`` (dir_path, polled_at)."""
    file_cursors = emissions.selectExpr(
        "dir_path", "polled_at", f"struct({', '.join(_EMISSION_CURSOR_EXPRS)}) AS own"
    )
    polls = (
        polls.select("dir_path", "polled_at")
        .unionByName(file_cursors, allowMissingColumns=True)
        .groupBy("dir_path", "polled_at")
        .agg(F.expr("count(own) AS emitted_count"), F.expr("max(own) AS own"))
    )
    return (
        OrderedFrame.of(
            _with_cursor(polls, cursors), ["dir_path"], ["polled_at"], pin=True
        )
        .running(earlier=preceding_max("own"))
        .with_columns(
            cursor="greatest(own, earlier, struct(last_mtime_ms, last_name, emitted))"
        )
        .rows.select("dir_path", "polled_at", "emitted_count", "cursor.*")
    )


def with_replay_counts(checkpoints: DataFrame) -> DataFrame:
    """Add ``replay_count``: the number of files a scan would emit if restarted from each checkpoint."""
    totals = checkpoints.groupBy("dir_path").agg(F.expr("max(emitted) AS _total"))
    joined_df = salted_join(checkpoints, totals, ["dir_path"], ["polled_at"])
    return joined_df.selectExpr("* EXCEPT (_total)", "_total - emitted AS replay_count")


def find_missed_versions(listings: DataFrame) -> DataFrame:
    """Return the file versions that a time-only scan skips, and whether a (time, name) cursor would emit them."""
    versions = materialize_if_large(
        _order_by_poll(file_versions(listings))
        .running(
            _pair=preceding_max(F.expr(_TIME_NAME_CURSOR)),
            _time=preceding_max(F.expr(_TIME_WATERMARK)),
        )
        .rows.selectExpr(
            "dir_path",
            "entry_name",
            "mtime_ms",
            "polled_at AS first_seen",
            "greatest(_time.mtime_ms, 0L) AS cursor_ms",
            f"{_TIME_NAME_CURSOR} > greatest(_pair, {_INITIAL_TIME_NAME_CURSOR}) AS caught_by_name",
            f"mtime_ms <= 0 OR coalesce({_TIME_WATERMARK} < _time, false) AS is_missed",
        )
    )
    files = versions.groupBy("dir_path", "entry_name").agg(
        F.expr("bool_and(is_missed) AS never_emitted")
    )
    return salted_join(
        versions.where("is_missed").drop("is_missed"),
        files,
        ["dir_path", "entry_name"],
        ["mtime_ms"],
    )


def diff_listings(listings: DataFrame) -> DataFrame:
    """Return the files that were added, modified or removed between consecutive polls.

    Each entry is the new side at its own poll and the old side at the next, so one aggregation pairs them.
    """
    polls = OrderedFrame.of(
        listings.select("dir_path", "polled_at").distinct(),
        ["dir_path"],
        ["polled_at"],
        pin=True,
    )
    polls = polls.running(next_poll=next_value("polled_at")).result()
    stacked_df = salted_join(
        listings.where("NOT is_dir"), polls, ["dir_path", "polled_at"], ["entry_name"]
    ).selectExpr(
        "* EXCEPT (polled_at)",
        "stack(2, polled_at, true, next_poll, false) AS (compared_at, is_new)",
    )
    return (
        stacked_df.where("compared_at IS NOT NULL")
        .groupBy("dir_path", F.expr("compared_at AS polled_at"), "entry_name")
        .agg(
            F.expr("max(byte_length) FILTER (WHERE NOT is_new) AS old_length"),
            F.expr("max(byte_length) FILTER (WHERE is_new) AS new_length"),
            F.expr("min(mtime_ms) != max(mtime_ms) AS touched"),
        )
        .where("touched OR NOT old_length <=> new_length")
        .selectExpr(
            "dir_path",
            "polled_at",
            "entry_name",
            """CASE WHEN old_length IS NULL THEN 'added'
                    WHEN new_length IS NULL THEN 'removed' ELSE 'modified' END AS change_kind""",
            "old_length",
            "new_length",
        )
    )


def schedule_polls(scanners: DataFrame, listings: DataFrame) -> DataFrame:
    """Select the directory polls that each scanner runs, given its ``init_delay`` and ``sleep_time``.

    A scanner starts at its directory's first poll. Scanners with a negative or non-finite setting never poll.
    """
    file_count = F.expr("count(DISTINCT IF(is_dir, NULL, entry_name)) AS file_count")
    polls = materialize_if_large(
        listings.groupBy("dir_path", "polled_at").agg(file_count)
    )
    start_times = polls.groupBy("dir_path").agg(F.expr("min(polled_at) AS started_at"))
    schedules = (
        scanners.select("operator_id", "dir_path", "init_delay", "sleep_time")
        .withColumns(
            {
                "init_delay": F.expr("coalesce(init_delay, 0)"),
                "sleep_time": F.coalesce("sleep_time", F.lit(DEFAULT_SLEEP_SECONDS)),
            }
        )
        .where(
            "least(init_delay, sleep_time) >= 0 AND greatest(init_delay, sleep_time) < double('inf')"
        )
    )
    schedules = salted_join(schedules, start_times, ["dir_path"], ["operator_id"])
    candidates = fan_out_join(schedules, polls, ["dir_path"], ["operator_id"])
    triggers = compute_deadline_triggers(
        OrderedFrame.of(candidates, ["operator_id"], ["polled_at"], pin=True),
        reach=epoch_micros("polled_at"),
        renew=epoch_micros("polled_at")
        + F.greatest(seconds_as_micros("sleep_time"), F.lit(1)),
        first_deadline=epoch_micros("started_at") + seconds_as_micros("init_delay"),
        keep=["file_count"],
    )
    return (
        triggers.result()
        .where("tripped")
        .selectExpr("operator_id", "trips AS scan_no", "polled_at", "file_count")
    )
