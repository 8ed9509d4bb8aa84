"""Exactly-once processing of streaming copy requests. Batches must arrive in ascending ``request_id`` order.

Each batch is planned against the current file system state, so its cost does not grow with request history.
The plan is persisted before the first copy, so a replay does not mistake its own output for the initial state.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, Scratch
from spoolway.functions.messages import error_message, success_message
from spoolway.operators.copy_chains import plan_moves
from spoolway.operators.copying import (
    Copier,
    Site,
    copy_files,
    copy_in_order,
    protect_targets,
    refuse_nested,
    remove_files,
)
from spoolway.operators.sequences import ABSENT, FILE, FOLDER
from spoolway.streaming.state import HighWaterMark
from spoolway.streaming.steps import StepTables

_ORDER_COLUMNS = ["request_id"]


class CopyFlow:
    """Copies files in one direction. An existing target is overwritten only if ``allow_overwrite`` is true."""

    def __init__(self, copier: Copier, out: Folder):
        self._copier = copier
        self._progress = HighWaterMark(out.child("progress"), _ORDER_COLUMNS)
        self._plans = StepTables(out.child("plan"))
        self.log = StepTables(out.child("copy_log"))

    def process(self, requests: DataFrame, step: str) -> None:
        if self._progress.has_passed(step):
            return
        plan = self._plans.put(
            step, lambda: self._plan(self._progress.unseen(requests, step))
        )
        self.log.put(
            step,
            lambda: copy_in_order(
                plan, self._copier.source, self._copier.target, _ORDER_COLUMNS
            ),
        )
        self._progress.advance(plan, step)
        self._plans.discard_before(step)

    def _plan(self, requests: DataFrame) -> DataFrame:
        return refuse_nested(
            protect_targets(self._copier.plan(requests, afresh=True), _ORDER_COLUMNS),
            _ORDER_COLUMNS,
        )


class MoveFlow:
    """Uploads, downloads and moves files between two stores. Each request sees the effects of all earlier ones.

    Requests with ``is_upload`` follow the direction of ``uploader`` and overwrite only with ``allow_overwrite``;
    downloads go in reverse and always overwrite. ``delete_source`` deletes the source. This library only deletes
    files it created, so the stores are the ``local`` and ``remote`` folders of a ``working_copy``.

    Copies within a batch run independently: each reads from the file that held its content at the start of the
    batch. That file is backed up first if the batch overwrites it, and no file is deleted until all copies of
    its content are complete.
    """

    def __init__(self, uploader: Copier, working_copy: Scratch, out: Folder):
        self._uploader = uploader
        self._working_copy = working_copy
        self._places = Site(working_copy.store)
        self._progress = HighWaterMark(out.child("progress"), _ORDER_COLUMNS)
        self._plans, self._kept, self._cleared, self.log, self.released = (
            StepTables(out.child(name))
            for name in ("plan", "kept", "cleared", "copy_log", "released")
        )

    def process(self, requests: DataFrame, step: str) -> None:
        if not self._progress.has_passed(step):
            self.copy(requests, step)
            self.release(step)

    def copy(self, requests: DataFrame, step: str) -> None:
        """Run phase one of a batch: plan, execute and log all its copies."""
        plan = self._plans.put(
            step, lambda: self._plan(self._progress.unseen(requests, step), step)
        )
        needs_backup = plan.where("read_from != origin")
        backup_plan = needs_backup.selectExpr(
            "origin AS source_path", "read_from AS target_path"
        ).distinct()
        backup_log = self._kept.put(
            step, lambda: copy_files(backup_plan, self._places, self._places)
        )
        conflicting_paths = _get_moved_sources(plan, FOLDER).subtract(
            backup_log.where("NOT ok").select("source_path")
        )
        self._cleared.put(
            step, lambda: remove_files(conflicting_paths, self._working_copy)
        )
        self.log.put(step, lambda: self._carried_out(plan))

    def release(self, step: str) -> None:
        """Run phase two of a batch: delete moved sources and backups, except those involved in a failed copy."""
        plan = self._plans.get(step)
        cleanup_paths = _get_moved_sources(plan, ABSENT).union(
            plan.where("read_from != origin").select("read_from")
        )
        failed_copies = plan.where("origin IS NOT NULL").join(
            self.log.get(step).where("status = 'failed'"), _ORDER_COLUMNS, "semi"
        )
        retained_paths = failed_copies.selectExpr(
            "explode(array(read_from, target_place))"
        )
        self.released.put(
            step,
            lambda: remove_files(
                cleanup_paths.subtract(retained_paths), self._working_copy
            ),
        )
        self._progress.advance(plan, step)
        for tables in (self._plans, self._kept, self._cleared):
            tables.discard_before(step)

    def _plan(self, requests: DataFrame, step: str) -> DataFrame:
        local_store, remote_store = (
            self._working_copy.child(name).store for name in ("local", "remote")
        )
        source = replace(self._uploader.source, store=local_store)
        target = replace(self._uploader.target, store=remote_store)
        plan = plan_moves(
            requests,
            replace(self._uploader, source=source, target=target),
            self._places.store,
        )
        backup_path_expr = f"'/aside/{step}-' || sha2(origin, 256)"
        return plan.selectExpr(
            "*",
            f"IF(origin_ends_as IN ({FILE}, {FOLDER}), {backup_path_expr}, origin) AS read_from",
        )

    def _carried_out(self, plan: DataFrame) -> DataFrame:
        problem_expr = """CASE WHEN source_path IS NULL THEN 'a file name is missing'
                          WHEN status = 'conflict' THEN target_path || ' already exists'
                          WHEN status = 'failed' THEN concat('no file ', source_path, ' or no place at ', target_path)
                     END AS problem"""
        copies = plan.selectExpr(
            "request_id",
            "status",
            "struct(is_upload, source_path, target_path) AS asked",
            "read_from AS source_path",
            "target_place AS target_path",
            f"target_ends_as != {FILE} AS is_passing",
            problem_expr,
        )
        log = copy_in_order(copies, self._places, self._places, _ORDER_COLUMNS)
        log = log.select(
            "request_id",
            "asked.*",
            "status",
            "file_size",
            "content_md5",
            "elapsed_ms",
            "problem",
        )
        local_uri = self._uploader.source.uri
        remote_uri = self._uploader.target.uri
        source_uri = F.concat(
            F.when(F.col("is_upload"), local_uri).otherwise(remote_uri), "source_path"
        )
        target_uri = F.concat(
            F.when(F.col("is_upload"), remote_uri).otherwise(local_uri), "target_path"
        )
        message = F.coalesce(
            error_message("problem"),
            success_message("file_size", source_uri, target_uri),
        )
        return log.withColumn("message", message)


def _get_moved_sources(plan: DataFrame, final_state: int) -> DataFrame:
    """Return the source paths of moved files, where the path is in ``final_state`` after the batch."""
    return plan.where(f"status = 'moved' AND source_ends_as = {final_state}").select(
        "source_place"
    )
