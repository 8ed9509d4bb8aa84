"""Greedy segmentation of ordered rows, where each boundary depends on the previous one.

Size-based file rolling, time-based file rolling, small-file packing and scan throttling all follow one
rule: a row *triggers* when its ``reach`` is at or past the current deadline, and its ``renew`` value then
becomes the deadline. Window functions cannot express this, so tasks compute it with NumPy on sorted
Arrow batches.

Hot keys are still processed in parallel, with exact results. Each chunk first builds a transition table
covering every possible incoming deadline. The tables are then applied in order, with one lookup per
chunk, to determine each chunk's initial deadline and trigger count.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Scratch, pinned
from spoolway.operators.batches import ArrowPass, Batches, with_group_starts
from spoolway.operators.chunks import CHUNK_COLUMN
from spoolway.operators.ordering import OrderedFrame, join_per_chunk
from spoolway.storage import Store

# Sentinels: the reach of a row that triggers only when forced, and a deadline that every other row meets.
NEVER_TRIGGER = -(1 << 62)
IMMEDIATE_DEADLINE = NEVER_TRIGGER + 1

# Takes a subset of a stream and column names, and returns an ArrowPass over those rows in order.
RowProvider = Callable[[OrderedFrame, Sequence[str]], ArrowPass]

_INPUT_COLUMNS = ("_reach", "_renew", "_forced")
_OUTPUT_SCHEMA = "tripped boolean, trips bigint, deadline bigint"
_TRANSITION_DTYPE = np.dtype([("reach", "<i8"), ("trips", "<i8"), ("deadline", "<i8")])
_SUMMARY_SCHEMA = "table_path string, page_ends array<bigint>, page_rows bigint, fixed_trips bigint, fixed_deadline bigint"


def compute_deadline_triggers(
    stream: OrderedFrame,
    reach: Column,
    renew: Column,
    keep: Sequence[str],
    first_deadline: Column | None = None,
    forced: Column | None = None,
) -> ArrowPass:
    """Add the trigger flag ``tripped``, its running count ``trips`` and the ``deadline`` after each row.

    A key's first row triggers unless it falls short of ``first_deadline``; ``forced`` rows always trigger.
    The ``renew`` value of a triggering row must exceed the ``reach`` of all rows since the last forced row.
    Only the stream's grouping and ordering columns and the ``keep`` columns are retained from the input.
    """
    stream = stream.with_columns(
        _reach=reach.cast("bigint"),
        _renew=renew.cast("bigint"),
        _forced="false" if forced is None else forced,
    )

    def get_sorted_rows(frame: OrderedFrame, columns: Sequence[str]) -> ArrowPass:
        return ArrowPass.over(frame.arranged(*columns, *_INPUT_COLUMNS))

    return compute_deadline_triggers_from(stream, get_sorted_rows, keep, first_deadline)


def compute_deadline_triggers_from(
    stream: OrderedFrame,
    row_provider: RowProvider,
    keep: Sequence[str],
    first_deadline: Column | None,
) -> ArrowPass:
    """Like ``compute_deadline_triggers``, but ``row_provider`` supplies rows with _reach, _renew and _forced."""
    initial_deadline = (
        F.lit(IMMEDIATE_DEADLINE)
        if first_deadline is None
        else F.coalesce(first_deadline, F.lit(IMMEDIATE_DEADLINE))
    )
    stream = stream.with_columns(_deadline=initial_deadline, _trips="0L")
    if stream.is_split:
        with_start_states = join_per_chunk(
            stream.rows, _compute_chunk_start_states(stream.hot_part(), row_provider)
        )
        stream = replace(stream, rows=with_start_states, outline=None).with_columns(
            _deadline="coalesce(entry_deadline, _deadline)",
            _trips="coalesce(entry_trips, _trips)",
        )
    group_columns = stream.groups
    passthrough_columns = list(dict.fromkeys([*group_columns, *stream.order, *keep]))

    def mark_triggers(batches: Batches) -> Batches:
        deadline = trigger_count = 0
        for batch, group_starts in with_group_starts(batches, group_columns):
            reach, renew, forced = _get_input_arrays(batch)
            start_deadlines, start_counts = (
                batch[name].to_numpy().copy() for name in ("_deadline", "_trips")
            )
            if not group_starts[0]:
                group_starts[0], start_deadlines[0], start_counts[0] = (
                    True,
                    deadline,
                    trigger_count,
                )
            triggered = _find_triggers(
                reach,
                renew,
                group_starts | forced,
                np.where(forced, NEVER_TRIGGER, start_deadlines),
            )
            batch_counts = triggered.cumsum()
            trigger_counts = (
                batch_counts
                + (start_counts - batch_counts + triggered)[
                    _last_flagged_indices(group_starts)
                ]
            )
            deadlines = np.where(triggered, renew, start_deadlines)[
                _last_flagged_indices(group_starts | triggered)
            ]
            deadline = deadlines[-1]
            trigger_count = trigger_counts[-1]
            trigger_columns = {
                "tripped": triggered,
                "trips": trigger_counts,
                "deadline": deadlines,
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_columns} | trigger_columns
            )

    return row_provider(stream, [*passthrough_columns, "_deadline", "_trips"]).then(
        mark_triggers, passthrough_columns, _OUTPUT_SCHEMA
    )


def _get_input_arrays(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in _INPUT_COLUMNS]


def _last_flagged_indices(flags: np.ndarray) -> np.ndarray:
    """Return the index of the last flagged row at or before each row."""
    return np.maximum.accumulate(np.where(flags, np.arange(len(flags)), 0))


def _find_triggers(
    reach: np.ndarray, renew: np.ndarray, reset_mask: np.ndarray, deadlines: np.ndarray
) -> np.ndarray:
    """Return a mask of triggering rows, resetting the deadline from ``deadlines`` where ``reset_mask`` is set."""
    triggered = np.zeros(len(reach), bool)
    boundaries = [*np.flatnonzero(reset_mask), len(reach)]
    for start, stop in zip(boundaries, boundaries[1:]):
        running_max = np.maximum.accumulate(reach[start:stop])
        index = start + running_max.searchsorted(deadlines[start])
        while index < stop:
            triggered[index] = True
            index = max(start + running_max.searchsorted(renew[index]), index + 1)
    return triggered


def _build_transition_table(reach: np.ndarray, renew: np.ndarray) -> np.ndarray:
    """Build a table that maps an incoming deadline to a trigger count and final deadline.

    A lookup uses the first entry whose ``reach`` is at or past the incoming deadline.
    """
    num_rows = len(reach)
    running_max = np.maximum.accumulate(reach)
    indices = np.arange(num_rows)
    next_trigger = np.maximum(running_max.searchsorted(renew), indices + 1)
    steps = (next_trigger < num_rows).astype(np.int64)
    last_trigger = np.where(next_trigger < num_rows, next_trigger, indices)
    while (extra_steps := steps[last_trigger]).any():
        steps = steps + extra_steps
        last_trigger = last_trigger[last_trigger]
    table = np.empty(num_rows, _TRANSITION_DTYPE)
    table["reach"], table["trips"], table["deadline"] = (
        running_max,
        steps + 1,
        renew[last_trigger],
    )
    is_run_end = np.ones(num_rows, bool)
    is_run_end[:-1] = (steps[1:] != steps[:-1]) | (
        last_trigger[1:] != last_trigger[:-1]
    )
    return table[is_run_end]


def _summarise_chunk(chunk: pa.Table, store: Store) -> dict:
    """Write a chunk's transition table and return a summary that indexes each page by its last ``reach``.

    Rows from the first forced row onward do not depend on the incoming deadline, so their result is
    stored directly in ``fixed_trips`` and ``fixed_deadline``.
    """
    reach, renew, forced = _get_input_arrays(chunk)
    prefix_length = int(forced.argmax()) if forced.any() else len(forced)
    fixed_triggers = np.flatnonzero(
        _find_triggers(reach, renew, forced, np.full(len(reach), NEVER_TRIGGER))
    )
    table = _build_transition_table(reach[:prefix_length], renew[:prefix_length])
    page_rows = math.isqrt(len(table)) + 1
    table_path = f"/{uuid.uuid4().hex}"
    with store.create(table_path) as handle:
        handle.write(table.tobytes())
    page_ends = np.append(
        table["reach"][page_rows - 1 :: page_rows], table["reach"][-1:]
    )
    return {
        "table_path": [table_path],
        "page_ends": pa.array([page_ends], pa.list_(pa.int64())),
        "page_rows": [page_rows],
        "fixed_trips": [len(fixed_triggers)],
        "fixed_deadline": [
            int(renew[fixed_triggers[-1]]) if len(fixed_triggers) else 0
        ],
    }


def _apply_chunk_transition(
    summary: dict, store: Store, deadline: int, trigger_count: int
) -> tuple[int, int]:
    """Return the deadline and trigger count after a chunk, reading at most one page of its transition table."""
    page = int(np.searchsorted(summary["page_ends"], deadline))
    if page < len(summary["page_ends"]):
        page_bytes = summary["page_rows"] * _TRANSITION_DTYPE.itemsize
        with store.open(summary["table_path"]) as handle:
            handle.seek(page * page_bytes)
            entries = np.frombuffer(handle.read(page_bytes), _TRANSITION_DTYPE)
        entry = entries[entries["reach"].searchsorted(deadline)]
        deadline = int(entry["deadline"])
        trigger_count = trigger_count + int(entry["trips"])
    if summary["fixed_trips"]:
        return summary["fixed_deadline"], trigger_count + summary["fixed_trips"]
    return deadline, trigger_count


def _compute_chunk_start_states(
    hot_stream: OrderedFrame, row_provider: RowProvider
) -> DataFrame:
    """Return the initial deadline and trigger count for each chunk of the hot keys."""
    keys = hot_stream.keys
    metadata_columns = [*hot_stream.groups, "_deadline"]
    with Scratch(hot_stream.rows.sparkSession) as scratch:
        store = scratch.store

        def summarise_chunks(batches: Batches) -> Batches:
            for chunk in _iter_chunks(batches):
                metadata = {
                    name: chunk[name][:1].combine_chunks() for name in metadata_columns
                }
                yield pa.record_batch(metadata | _summarise_chunk(chunk, store))

        def propagate_state(batches: Batches) -> Batches:
            state = None
            for batch, group_starts in with_group_starts(batches, keys):
                start_states = []
                for index, is_first in enumerate(group_starts):
                    (summary,) = batch.slice(index, 1).to_pylist()
                    start_states.append(
                        (summary["_deadline"], 0) if is_first else state
                    )
                    state = _apply_chunk_transition(summary, store, *start_states[-1])
                deadlines, trigger_counts = zip(*start_states)
                yield pa.record_batch(
                    {
                        CHUNK_COLUMN: batch[CHUNK_COLUMN],
                        "entry_deadline": deadlines,
                        "entry_trips": trigger_counts,
                    }
                )

        return pinned(
            row_provider(hot_stream, metadata_columns)
            .then(summarise_chunks, metadata_columns, _SUMMARY_SCHEMA)
            .result()
            .repartition(*keys)
            .sortWithinPartitions(*hot_stream.groups)
            .mapInArrow(
                propagate_state,
                f"{CHUNK_COLUMN} int, entry_deadline bigint, entry_trips bigint",
            )
        )


def _iter_chunks(batches: Batches) -> Iterator[pa.Table]:
    """Regroup a partition's batches into one table per chunk. The split points bound each table's size."""
    buffered: list[pa.RecordBatch] = []
    for batch, chunk_starts in with_group_starts(batches, [CHUNK_COLUMN]):
        offset = 0
        for start in np.flatnonzero(chunk_starts):
            if buffered or start:
                yield pa.Table.from_batches([*buffered, batch[offset:start]])
            buffered, offset = [], start
        buffered.append(batch[offset:])
    if buffered:
        yield pa.Table.from_batches(buffered)
