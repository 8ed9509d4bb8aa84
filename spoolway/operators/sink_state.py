"""Track the per-key state that a sink needs to resume after a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.operators.joins import lookup_join
from spoolway.operators.ordering import OrderedFrame, count, previous_value, running_sum
from spoolway.operators.sinks import FileSink

_STATE_FIELDS = (
    "file_num",
    "open_rows",
    "open_size",
    "opened_at",
    "raw_name",
    "numbered_names",
)
# Derive the state from the latest file's totals. If that file is closed, reset them and advance the file number.
_FILE_STATE_EXPRS = (
    "file_num + int(NOT is_open) AS file_num",
    "IF(is_open, row_count, 0) AS open_rows",
    "IF(is_open, size, 0) AS open_size",
    "IF(is_open, ts, NULL) AS opened_at",
    "raw_name",
    "numbered_names",
)


def filter_unprocessed_rows(
    df: DataFrame, states: DataFrame, sink: FileSink
) -> DataFrame:
    """Drop rows at or before each key's last processed position, and attach the key's ``_state`` to the rest.

    Text pieces lack the last order column (the line number), so they are compared on the remaining ones.
    """
    state_lookup = states.select(
        sink.key,
        F.col("position").alias("_seen"),
        F.struct(*_STATE_FIELDS).alias("_state"),
    )
    order_cols = [name for name in sink.order if name in df.columns]
    last_position = (
        ", ".join(f"_seen.{name}" for name in order_cols)
        if len(sink.order) > 1
        else "_seen"
    )
    joined_df = lookup_join(df, state_lookup, [sink.key], order_cols)
    return joined_df.where(
        f"_seen IS NULL OR ({', '.join(order_cols)}) > ({last_position})"
    ).drop("_seen")


def _select_piece_metadata(pieces: DataFrame, sink: FileSink) -> DataFrame:
    """Select the pieces' metadata columns, using the same schema for every sink type."""
    exprs = (
        ("raw_name", "numbered_names")
        if sink.name_column
        else ("string(NULL) AS raw_name", "0L AS numbered_names")
    )
    return pieces.selectExpr(
        sink.key,
        "position",
        "file_num",
        "row_count",
        "size",
        "ts",
        "opens",
        "closed_by",
        *exprs,
    )


def _states_to_pieces(
    states: DataFrame, sink: FileSink, *extra_exprs: str
) -> DataFrame:
    """Convert each state to a synthetic piece that summarizes the previously processed rows."""
    return states.selectExpr(
        sink.key,
        "position",
        "file_num - int(open_rows = 0) AS file_num",
        "open_rows AS row_count",
        "open_size AS size",
        "opened_at AS ts",
        "true AS opens",
        "raw_name",
        "numbered_names",
        *extra_exprs,
    )


def advance_states(
    pieces: DataFrame,
    states: DataFrame | None,
    sink: FileSink,
    step: str,
    expiry_condition: str = "false",
) -> DataFrame:
    """Apply a batch of ``pieces`` to the previous ``states`` and return each key's updated state.

    Two extra columns locate earlier pieces: ``open_since`` is the ``step`` in which the open file started,
    and ``closed_since`` is the starting step of a previously open file that is now closed. ``expiry_condition``
    is a SQL predicate on a file's first ``ts`` that closes the file without waiting for another row.
    """
    metadata = _select_piece_metadata(pieces, sink).selectExpr("*", f"'{step}' AS step")
    if states is not None:
        metadata = metadata.unionByName(
            _states_to_pieces(states, sink, "open_since AS step"),
            allowMissingColumns=True,
        )
    file_totals = metadata.groupBy(sink.key, "file_num").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in ("row_count", "size")),
        *(
            F.expr(f"max(IF(opens, {name}, NULL)) AS {name}")
            for name in ("ts", "raw_name", "numbered_names")
        ),
        F.expr("count(closed_by) AS closings"),
        F.expr("max(position) AS position"),
        F.expr("min(step) AS step"),
    )
    return (
        file_totals.groupBy(sink.key)
        .agg(
            F.expr(
                "max(struct(file_num, closings, row_count, size, ts, raw_name, numbered_names, step)) AS latest"
            ),
            F.expr("max(position) AS position"),
            F.expr(f"nullif(min(step), '{step}') AS held_since"),
        )
        .select("*", "latest.*")
        .selectExpr(
            "*",
            f"row_count > 0 AND closings = 0 AND NOT ({expiry_condition}) AS is_open",
        )
        .selectExpr(
            sink.key,
            "position",
            *_FILE_STATE_EXPRS,
            "IF(is_open, step, NULL) AS open_since",
            "IF(is_open AND step = held_since, NULL, held_since) AS closed_since",
        )
    )


def close_states(states: DataFrame) -> DataFrame:
    """Return the states with every open file marked as closed."""
    updates = {
        "file_num": "file_num + int(open_rows > 0)",
        "open_rows": "0L",
        "open_size": "0L",
        "opened_at": "CAST(NULL AS timestamp_ntz)",
        "open_since": "string(NULL)",
        "closed_since": "open_since",
    }
    return states.withColumns({name: F.expr(expr) for name, expr in updates.items()})


def compute_marker_states(
    pieces: DataFrame, states: DataFrame | None, sink: FileSink
) -> DataFrame:
    """Return the sink state at every marker. Each marker must be in its own piece."""
    metadata = _select_piece_metadata(pieces, sink).selectExpr(
        "*", "row_count = 0 AS is_marker"
    )
    if states is not None:
        metadata = metadata.unionByName(
            _states_to_pieces(states, sink, "false AS is_marker"),
            allowMissingColumns=True,
        )
    return (
        OrderedFrame.of(metadata, [sink.key, "file_num"], ["position"])
        .running(
            _rows=running_sum("row_count"),
            _size=running_sum("size"),
            _closings=count(F.isnotnull("closed_by")),
            _first=previous_value(F.expr("IF(opens, struct(ts, raw_name), NULL)")),
        )
        .where("is_marker")
        .with_columns(
            is_open="_rows > 0 AND _closings = 0", row_count="_rows", size="_size"
        )
        .with_columns(ts="_first.ts", raw_name="_first.raw_name")
        .rows.selectExpr(sink.key, "position", *_FILE_STATE_EXPRS)
    )
