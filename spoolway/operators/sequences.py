"""Determine which requests in a sequence succeed when each sees the effects of all earlier ones.

A request *accesses* one or more paths (``place``) and succeeds if every path is in a state allowed by that
access's ``accepts`` bitmask. Each path then moves to the state in ``leaves``, or is unchanged if that is null.

Each pass evaluates all pending requests at once against every state that a path could still be in. This
resolves hot paths within a pass or two, and resolved requests are dropped from later passes. The remaining
dependency chains form independent connected components, which run in parallel and are each resolved sequentially.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics, pinned
from spoolway.operators.batches import Batches
from spoolway.operators.components import connected_components
from spoolway.operators.ordering import OrderedFrame, with_row_number, previous_value
from spoolway.settings import FOLD_REQUESTS

# Path states as bit flags. A locked file is one that cannot be read.
ABSENT, FILE, LOCKED, FOLDER = 1, 2, 4, 8

_PASSES_BEFORE_SEQUENTIAL = 3
_ACCESS_COLUMNS = ("request_id", "place", "accepts", "leaves", "state", "since")
_LAST_WRITE = "IF(ok AND leaves IS NOT NULL, struct(request_id, leaves), NULL)"
_MIN_REQUEST_ID = -(1 << 63)


def resolve_request_outcomes(accesses: DataFrame) -> DataFrame:
    """Add each access's request outcome (``ok``), observed state (``found``) and that state's writer (``left_by``).

    ``accesses`` has ``request_id``, ``place``, ``accepts``, ``leaves`` and the path's initial ``state``.
    """
    accesses = pinned(accesses)
    pending = accesses.selectExpr(
        "*", f"{_MIN_REQUEST_ID}L AS since", "boolean(NULL) AS ok"
    )
    outcome_dfs = []
    for pass_num in count(1):
        pending, unresolved_count = save_with_metrics(
            _assessed(pending), "count_if(ok IS NULL)"
        )
        if unresolved_count and pass_num >= _PASSES_BEFORE_SEQUENTIAL:
            pending, unresolved_count = save_with_metrics(
                _resolve_sequentially(pending), "count_if(ok IS NULL)"
            )
        outcome_dfs.append(pending.where("ok IS NOT NULL").select("request_id", "ok"))
        if not unresolved_count:
            break
    resolved_df = accesses.join(
        reduce(DataFrame.union, outcome_dfs).distinct(), "request_id"
    )
    return (
        OrderedFrame.of(resolved_df, ["place"], ["request_id"], pin=True)
        .running(_last=previous_value(F.expr(_LAST_WRITE)))
        .with_columns(found="coalesce(_last.leaves, state)", left_by="_last.request_id")
        .result()
        .drop("_last")
    )


def _assessed(pending: DataFrame) -> DataFrame:
    """Apply resolved writes to the ``state`` of later accesses, then re-evaluate and return the pending ones."""
    states = (ABSENT, FILE, FOLDER)
    write_template = "IF(ok IS NULL AND leaves = {}, request_id, NULL)"
    pending_writes = {
        f"_{state}": previous_value(F.expr(write_template.format(state)))
        for state in states
    }
    request_outcome = F.min("_allowed").over(Window.partitionBy("request_id"))
    return (
        OrderedFrame.of(
            pending.where("ok IS NOT FALSE"), ["place", "since"], ["request_id"]
        )
        .running(_last=previous_value(F.expr(_LAST_WRITE)), **pending_writes)
        .where("ok IS NULL")
        .with_columns(
            state="coalesce(_last.leaves, state)",
            since="coalesce(_last.request_id, since)",
        )
        .with_columns(
            _possible=" | ".join(
                ["state", *(f"IF(_{state} >= since, {state}, 0)" for state in states)]
            )
        )
        .with_columns(
            _allowed="CASE _possible & accepts WHEN 0 THEN -1 WHEN _possible THEN 1 ELSE 0 END"
        )
        .rows.withColumn("_ruling", request_outcome)
        .selectExpr(*_ACCESS_COLUMNS, "nullif(_ruling, 0) > 0 AS ok")
    )


def _resolve_sequentially(pending: DataFrame) -> DataFrame:
    """Resolve requests that share paths in order, up to ``FOLD_REQUESTS`` per connected component in each pass."""
    edges = pending.select("request_id", F.xxhash64("place", "since"))
    components = connected_components(edges).withColumnRenamed("node", "request_id")
    requests = pending.groupBy("request_id").agg(
        F.collect_list(F.struct(*_ACCESS_COLUMNS)).alias("visits")
    )
    ranked_df = with_row_number(
        requests.join(components, "request_id"), ["component"], ["request_id"], "turn"
    )
    outcomes = (
        ranked_df.where(F.col("turn") <= FOLD_REQUESTS.get(pending.sparkSession))
        .repartition("component")
        .sortWithinPartitions("component", "turn")
        .mapInArrow(_resolve_batches, "request_id bigint, _outcome boolean")
    )
    return pending.join(outcomes, "request_id", "left").selectExpr(
        *_ACCESS_COLUMNS, "coalesce(ok, _outcome) AS ok"
    )


def _resolve_batches(batches: Batches) -> Batches:
    states: dict[tuple, int] = {}
    for batch in batches:
        outcomes = []
        for row_number, accesses in zip(
            batch["turn"].to_pylist(), batch["visits"].to_pylist()
        ):
            if row_number == 1:
                states.clear()
            by_key = {(access["place"], access["since"]): access for access in accesses}
            outcomes.append(
                all(
                    states.get(key, access["state"]) & access["accepts"]
                    for key, access in by_key.items()
                )
            )
            if outcomes[-1]:
                states |= {
                    key: access["leaves"]
                    for key, access in by_key.items()
                    if access["leaves"]
                }
        yield pa.record_batch(
            {
                "request_id": batch["request_id"],
                "_outcome": pa.array(outcomes, pa.bool_()),
            }
        )
