"""Scanners that switch directories in response to a control stream.

A control message that names an existing directory other than the current one starts a *span*, which lasts
until the scanner's next switch. A span includes its directory's last poll at or before its start, because a
switch triggers an immediate scan, and all later polls before its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics
from spoolway.functions.paths import child, to_directory_path
from spoolway.functions.times import timestamp
from spoolway.operators.joins import fan_out_join
from spoolway.operators.ordering import (
    OrderedFrame,
    count,
    next_value,
    preceding_max,
    with_row_number,
    previous_value,
)


def assess_ordered_controls(
    controls: DataFrame, catalog: DataFrame, home_dir: str
) -> OrderedFrame:
    """Deduplicate and order each scanner's messages, adding ``dir_path`` and the ``assess_controls`` columns."""
    messages = controls.select(
        "scanner_id",
        "sent_at",
        "control_id",
        to_directory_path("dir_name", home_dir).alias("dir_path"),
    )
    enriched_messages = messages.join(
        catalog.selectExpr("file_path AS dir_path", "is_dir"), "dir_path", "left"
    )
    return (
        OrderedFrame.of(
            enriched_messages,
            ["scanner_id"],
            ["sent_at", "control_id"],
            drop_repeats=True,
            pin=True,
        )
        .running(
            _current=previous_value(F.expr("IF(is_dir, dir_path, NULL)")),
            _bad=count(F.expr("is_dir IS NOT TRUE")),
        )
        .with_columns(
            status="""CASE WHEN dir_path IS NULL THEN 'empty'
                           WHEN is_dir IS NULL THEN 'missing'
                           WHEN NOT is_dir THEN 'not_directory'
                           WHEN dir_path = _current THEN 'same' ELSE 'switched' END""",
            active_dir="IF(is_dir, dir_path, _current)",
            strict_stopped="_bad > 0",
        )
    )


def assess_controls(
    controls: DataFrame, catalog: DataFrame, home_dir: str
) -> DataFrame:
    """Return each message's ``status``, the resulting ``active_dir``, and whether a strict scanner has stopped."""
    return assess_ordered_controls(controls, catalog, home_dir).rows.select(
        "control_id", "scanner_id", "status", "active_dir", "strict_stopped"
    )


def build_control_spans(
    controls: DataFrame, catalog: DataFrame, home_dir: str
) -> DataFrame:
    """Return one row per span; ``ends_at`` is null for a scanner's last span."""
    messages = assess_ordered_controls(controls, catalog, home_dir)
    switches = messages.where("status = 'switched'").running(
        ends_at=next_value("sent_at")
    )
    return switches.rows.select(
        "scanner_id", "control_id", "dir_path", "sent_at", "ends_at"
    )


def build_poll_index(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Number each directory's polls and add ``newest``, the maximum (mtime, path) among each poll's ``entries``."""
    latest_entries = entries.groupBy("dir_path", "polled_at").agg(
        F.expr("max(struct(mtime_ms, file_path)) AS newest")
    )
    polls = (
        listings.select("dir_path", "polled_at")
        .distinct()
        .join(latest_entries, ["dir_path", "polled_at"], "left")
    )
    return with_row_number(polls, ["dir_path"], ["polled_at"], "poll_no")


def get_file_entries(listings: DataFrame) -> DataFrame:
    """Return the distinct file entries in a poll log, with their full paths."""
    files = (
        listings.where("NOT is_dir")
        .select("dir_path", "polled_at", "entry_name", "mtime_ms")
        .distinct()
    )
    return files.withColumn("file_path", child("dir_path", "entry_name"))


def join_spans_to_polls(spans: DataFrame, polls: DataFrame) -> DataFrame:
    """Join each span to the polls it includes; ``polls`` comes from ``build_poll_index``.

    Span boundaries are merged with the directory's polls in time order to convert them to poll numbers.
    This turns a range join into an equi-join, so no span is compared with a poll outside its range.
    """
    span_boundaries = spans.selectExpr(
        "dir_path",
        "struct(* EXCEPT (dir_path, ends_at)) AS span",
        "stack(2, sent_at, 2, coalesce(ends_at, TIMESTAMP_NTZ '9999-12-31'), 0) AS (moment, rank)",
        "control_id",
    )
    poll_events = polls.selectExpr(
        "dir_path", "polled_at AS moment", "1 AS rank", "0L AS control_id"
    )
    events = span_boundaries.unionByName(poll_events, allowMissingColumns=True)
    poll_ranges = (
        OrderedFrame.of(
            events, ["dir_path"], ["moment", "rank", "control_id"], pin=True
        )
        .running(polls_so_far=count(F.expr("rank = 1")))
        .rows.where("rank != 1")
        .groupBy("dir_path", "span")
        .agg(
            F.expr("max(IF(rank = 2, polls_so_far, 1)) AS first_poll"),
            F.expr("max(polls_so_far) AS last_poll"),
        )
        .where("last_poll > 0")
        .selectExpr(
            "dir_path", "span.*", "explode(sequence(first_poll, last_poll)) AS poll_no"
        )
    )
    # Force a sort-merge join: Spark cannot estimate the size of the exploded ranges and must not broadcast them.
    return poll_ranges.hint("merge").join(
        polls.where("newest IS NOT NULL"), ["dir_path", "poll_no"]
    )


def _join_poll_entries(
    span_polls: DataFrame, entries: DataFrame, condition: str
) -> DataFrame:
    """Join each span's polls to their entries, reading only the entries within the polls' time range."""
    span_polls, min_polled_at, max_polled_at = save_with_metrics(
        span_polls, "min(polled_at)", "max(polled_at)"
    )
    in_range = (
        F.col("polled_at").between(timestamp(min_polled_at), timestamp(max_polled_at))
        if min_polled_at
        else F.lit(False)
    )
    return fan_out_join(
        entries.where(in_range), span_polls, ["dir_path", "polled_at"], ["entry_name"]
    ).where(condition)


def scan_spans_resetting_cursor(
    spans: DataFrame, polls: DataFrame, entries: DataFrame
) -> DataFrame:
    """Emit files using an mtime-only cursor that resets to 0 for each span."""
    span_polls = (
        OrderedFrame.of(
            join_spans_to_polls(spans, polls), ["control_id"], ["polled_at"], pin=True
        )
        .running(cursor=preceding_max("newest.mtime_ms"))
        .with_columns(cursor="greatest(cursor, 0)")
        .where("newest.mtime_ms > cursor")
        .result()
    )
    return _join_poll_entries(span_polls, entries, "mtime_ms > cursor").select(
        "scanner_id",
        "sent_at",
        "control_id",
        "polled_at",
        "mtime_ms",
        "entry_name",
        "file_path",
    )


def scan_spans_keeping_cursor(
    spans: DataFrame,
    polls: DataFrame,
    entries: DataFrame,
    cursors: DataFrame | None = None,
) -> DataFrame:
    """Emit files using one (mtime, path) cursor per scanner, preserved across directory switches.

    ``cursors`` holds each scanner's most recently emitted file.
    """
    if cursors is None:
        spans = spans.selectExpr("*", "0L AS _mtime", "'' AS _path", "0L AS _emitted")
    else:
        last_emitted = cursors.selectExpr(
            "scanner_id",
            "mtime_ms AS _mtime",
            "file_path AS _path",
            "emit_no AS _emitted",
        )
        spans = spans.join(last_emitted, "scanner_id", "left").fillna(
            {"_mtime": 0, "_path": "", "_emitted": 0}
        )
    span_polls = (
        OrderedFrame.of(
            join_spans_to_polls(spans, polls),
            ["scanner_id"],
            ["sent_at", "control_id", "polled_at"],
            pin=True,
        )
        .running(cursor=preceding_max("newest"))
        .with_columns(
            cursor="greatest(cursor, struct(_mtime AS mtime_ms, _path AS file_path))"
        )
        .where("newest > cursor")
        .result()
    )
    emitted = _join_poll_entries(
        span_polls, entries, "struct(mtime_ms, file_path) > cursor"
    ).select("scanner_id", "_emitted", "control_id", "file_path", "mtime_ms")
    return with_row_number(
        emitted, ["scanner_id"], ["mtime_ms", "file_path"], "emit_no"
    ).selectExpr(
        "scanner_id",
        "_emitted + emit_no AS emit_no",
        "control_id",
        "file_path",
        "mtime_ms",
    )
