"""Assign ordered rows to output files according to a rolling policy.

The input is an ``OrderedFrame`` with a binary ``payload`` column, its length in ``payload_bytes`` and, where the
policy needs them, ``ts``, ``is_marker`` and ``raw_name``. ``roll_files`` numbers the files and packs their rows
into pieces for the writer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.functions.times import epoch_micros, seconds_as_micros
from spoolway.operators.batches import ArrowPass
from spoolway.operators.deadlines import NEVER_TRIGGER, compute_deadline_triggers
from spoolway.operators.ordering import OrderedFrame, count, previous_value, running_sum
from spoolway.operators.packing import pack

LINE_END = b"\n"

# Sink state: the number of the open file (or of the next file, if open_rows is 0), that file's row count, size,
# open time and name, and how many row-supplied file names have consumed a %FILENUM.
STATE_SCHEMA = (
    "file_num bigint, open_rows bigint, open_size bigint, opened_at timestamp_ntz, "
    "raw_name string, numbered_names bigint"
)
NO_LIMIT = 1 << 60
PER_ROW_COLUMNS = (
    "data",
    "row_count",
    "size",
    "ts",
    "position",
    "_latest_file",
    "_ends_file",
    "_next_reach",
)
_COLUMN_DEFAULTS = {
    "is_marker": "false",
    "ts": "CAST(NULL AS timestamp_ntz)",
    "_state": f"CAST(NULL AS struct<{STATE_SCHEMA}>)",
}


@dataclass(frozen=True)
class RollPolicy:
    """Conditions for closing a file. At most one limit may be set; zero means no limit.

    ``rows_per_file``
        Close after this many rows.
    ``bytes_per_file``
        Close when another row the size of the last one would not fit. Rows are never split, so a file can exceed
        the limit. An empty separator still counts as one byte per row.
    ``seconds_per_file``
        Close before the first row whose ``ts`` is at least this many seconds after that of the file's first row.
    ``close_on_marker``
        Close at every marker row. If a sink's very first row is a marker, it consumes file number 0.
    ``close_on_name_change``
        Close before a row whose ``raw_name`` differs from the previous row's.
    """

    rows_per_file: int = 0
    bytes_per_file: int = 0
    seconds_per_file: float = 0
    close_on_marker: bool = False
    close_on_name_change: bool = False

    def __post_init__(self) -> None:
        limits = (self.rows_per_file, self.bytes_per_file, self.seconds_per_file)
        if not all(limit >= 0 for limit in limits):
            raise ValueError("a limit per file must not be negative")
        if sum(limit > 0 for limit in limits) > 1:
            raise ValueError(
                "set only one of rows_per_file, bytes_per_file and seconds_per_file"
            )
        if self.close_on_name_change and self.has_limit:
            raise ValueError(
                "files that are named by their rows cannot also have a limit"
            )

    @property
    def has_limit(self) -> bool:
        return bool(self.rows_per_file or self.bytes_per_file or self.seconds_per_file)

    @property
    def is_greedy(self) -> bool:
        """True if each file boundary depends on the previous one, so a running count alone cannot find it."""
        return bool(
            self.bytes_per_file
            or self.seconds_per_file
            or (self.rows_per_file and self.close_on_marker)
        )

    def settings(self) -> dict[str, Column]:
        """Return the policy as literal columns for ``roll_files``."""
        return {
            "rows_per_file": F.lit(self.rows_per_file),
            "bytes_per_file": F.lit(self.bytes_per_file),
            "seconds_per_file": F.lit(float(self.seconds_per_file)),
            "close_on_marker": F.lit(self.close_on_marker),
        }


def roll_files(
    frame: OrderedFrame,
    policy: RollPolicy | None,
    *,
    separator: bytes = LINE_END,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Split ordered rows into files and return their packed pieces.

    If ``policy`` is None, each key's policy is read from the columns named in ``RollPolicy.settings``.
    If the rows have a ``_state`` struct (see ``STATE_SCHEMA``), each key resumes from that state. A marker belongs
    to the most recently opened file and adds no data to it.

    Each piece has the keys and ``file_num``; the order columns and ``ts`` of its first row, and ``opens`` if
    that row starts the file; ``data``, ``row_count`` and the ``size`` counted against the byte limit; and its
    last row's ``position`` and ``closed_by``, which is 'limit' or 'marker' if that row is known to close the
    file. A change in any ``split_by`` column starts a new piece.
    """
    frame = with_state(frame, **(policy.settings() if policy else {})).with_columns(
        data=f"IF(is_marker, X'', concat(payload, X'{separator.hex()}'))",
        row_count="IF(is_marker, 0L, 1L)",
        size=f"IF(is_marker, 0L, payload_bytes + {max(len(separator), 1)}L)",
        _payload_bytes="IF(is_marker, NULL, payload_bytes)",
        _ends_file="is_marker AND close_on_marker",
    )
    frame = _with_running_totals(frame, policy)
    if policy is None or policy.is_greedy:
        return pack_triggered_rows(
            frame, _compute_roll_triggers(frame, split_by), split_by
        )
    by_name = policy.close_on_name_change
    frame = (
        _number_files_by_row_count(frame)
        if policy.rows_per_file
        else _number_files_by_boundaries(frame, by_name)
    )
    first_cols = ["opens", "ts", *(("raw_name", "numbered_names") if by_name else ())]
    return pack(
        frame,
        ["file_num", *split_by],
        firsts=first_cols,
        lasts=["position", "closed_by"],
        sums=["size"],
    )


def with_state(frame: OrderedFrame, **columns: Column) -> OrderedFrame:
    """Fill in missing optional columns and derive each key's latest file number and open flag from ``_state``."""
    defaults = {
        name: expr
        for name, expr in _COLUMN_DEFAULTS.items()
        if name not in frame.rows.columns
    }
    return frame.with_columns(
        **defaults, **columns, position=frame.position()
    ).with_columns(
        _was_open="coalesce(_state.open_rows > 0, false)",
        _latest_file="coalesce(_state.file_num, 0) - IF(_state.open_rows > 0, 0, 1)",
    )


def _with_running_totals(
    frame: OrderedFrame, policy: RollPolicy | None
) -> OrderedFrame:
    """Count rows and bytes from the start of the open file, and flag rows that open a file regardless of limits.

    Only the aggregates that the policy needs are computed; the others are null.
    """
    aggs = {}
    output_exprs = {
        **dict.fromkeys(("_rows", "_bytes", "_size_before"), "bigint(NULL)"),
        "_must_open": "false",
    }
    if policy is None or policy.rows_per_file:
        aggs["_rows"] = running_sum("row_count")
        output_exprs["_rows"] = "_rows + coalesce(_state.open_rows, 0)"
    if policy is None or policy.bytes_per_file:
        aggs |= {
            "_bytes": running_sum("size"),
            "_size_before": previous_value("_payload_bytes"),
        }
        output_exprs |= {
            "_bytes": "_bytes + coalesce(_state.open_size, 0)",
            "_size_before": "_size_before",
        }
    if policy is None or policy.close_on_marker or not policy.has_limit:
        # Null on a key's first row. A marker there also opens a file, which stays empty but consumes a file number.
        aggs["_after_marker"] = previous_value(
            F.expr("IF(is_marker AND NOT _ends_file, NULL, _ends_file)")
        )
        output_exprs[
            "_must_open"
        ] = """IF(is_marker, _ends_file AND _after_marker IS NULL AND _state IS NULL,
                                      coalesce(_after_marker, NOT _was_open))"""
    if policy is not None and policy.close_on_name_change:
        aggs["_name_before"] = previous_value(F.expr("IF(is_marker, NULL, raw_name)"))
        output_exprs[
            "_must_open"
        ] += " OR NOT (is_marker OR raw_name <=> coalesce(_name_before, _state.raw_name))"
    return (frame.running(**aggs) if aggs else frame).with_columns(**output_exprs)


def _number_files_by_boundaries(frame: OrderedFrame, by_name: bool) -> OrderedFrame:
    uses_file_num = F.expr("_must_open AND NOT is_marker AND contains(raw_name, '%')")
    frame = frame.running(
        _opened=count(F.col("_must_open")),
        **({"_names": count(uses_file_num)} if by_name else {}),
    )
    if by_name:
        frame = frame.with_columns(
            numbered_names="_names + coalesce(_state.numbered_names, 0)"
        )
    return frame.with_columns(
        file_num="_latest_file + _opened",
        opens="_must_open",
        closed_by="IF(_ends_file, 'marker', NULL)",
    )


def _number_files_by_row_count(frame: OrderedFrame) -> OrderedFrame:
    return frame.with_columns(
        file_num="coalesce(_state.file_num, 0) + IF(_rows = 0, -1, (_rows - 1) DIV rows_per_file)",
        opens="NOT is_marker AND (_rows - 1) % rows_per_file = 0",
        closed_by="IF(NOT is_marker AND _rows % rows_per_file = 0, 'limit', NULL)",
    )


def _compute_roll_triggers(
    frame: OrderedFrame, passthrough_cols: Sequence[str]
) -> ArrowPass:
    """Find the rows that trigger a rollover. For every limit type, a file covers ``_span`` from its first ``_start``.

    Under a byte limit, each row is checked using the previous row's size, because the previous row
    determines whether the file stays open.
    """

    def select_by_limit_type(
        bytes_expr: str, time_expr: Column, rows_expr: str
    ) -> Column:
        bytes_case = F.when(F.expr("bytes_per_file > 0"), F.expr(bytes_expr))
        return bytes_case.when(F.expr("seconds_per_file > 0"), time_expr).otherwise(
            F.expr(rows_expr)
        )

    frame = frame.with_columns(
        _start=select_by_limit_type("_bytes - size", epoch_micros("ts"), "_rows - 1"),
        _span=select_by_limit_type(
            f"least(bytes_per_file, {NO_LIMIT}) + 1",
            F.greatest(seconds_as_micros("seconds_per_file"), F.lit(1)),
            f"IF(rows_per_file > 0, least(rows_per_file, {NO_LIMIT}), {NO_LIMIT})",
        ),
        _open_file_start=select_by_limit_type(
            "0L", epoch_micros("_state.opened_at"), "0L"
        ),
        _next_reach="CASE WHEN bytes_per_file > 0 THEN _bytes + _payload_bytes WHEN rows_per_file > 0 THEN _rows END",
    )
    return compute_deadline_triggers(
        frame,
        reach=F.expr(
            f"IF(is_marker, {NEVER_TRIGGER}, _start + least(coalesce(_size_before, 0), bytes_per_file))"
        ),
        renew=F.expr("_start + _span"),
        first_deadline=F.expr("IF(_was_open, _open_file_start + _span, NULL)"),
        forced=F.col("_must_open"),
        keep=[*PER_ROW_COLUMNS, *passthrough_cols],
    )


def pack_triggered_rows(
    frame: OrderedFrame, triggers: ArrowPass, split_by: Sequence[str] = ()
) -> DataFrame:
    """Pack rows that have the ``PER_ROW_COLUMNS`` into pieces, starting a new file at each trigger."""
    firsts = ["tripped", "ts", "_latest_file"]
    lasts = ["position", "_ends_file", "_next_reach", "deadline"]
    return pack(
        frame,
        ["trips", *split_by],
        firsts=firsts,
        lasts=lasts,
        sums=["size"],
        after=triggers,
    ).selectExpr(
        "* EXCEPT (trips, tripped, deadline, _latest_file, _ends_file, _next_reach)",
        "_latest_file + trips AS file_num",
        "tripped AS opens",
        "CASE WHEN _ends_file THEN 'marker' WHEN _next_reach >= deadline THEN 'limit' END AS closed_by",
    )
