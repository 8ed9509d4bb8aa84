"""Streaming flows that combine scanning, reading, writing and copying.

All components of a flow commit their work under the same step, so a restart recovers the scan cursor, the
open files and the logs in a consistent state.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, pinned, run_concurrently, workspace
from spoolway.functions.messages import error_message
from spoolway.functions.patterns import name_matches
from spoolway.functions.records import Layout, parse_csv
from spoolway.jobs.ingest import TEXT_FILE_PATTERN, directory_sink
from spoolway.jobs.transfers import fetch_plan
from spoolway.operators.copying import Site, copy_in_order
from spoolway.operators.deployments import resolve_read_requests
from spoolway.operators.joins import lookup_join
from spoolway.operators.ordering import OrderedFrame, count
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.writer import build_key_path, write_pieces
from spoolway.sources.blocks import DEFAULT_BLOCK_SIZE, compare_blocks
from spoolway.sources.text import TextReadResult, explode_lines, read_text
from spoolway.storage import Store
from spoolway.streaming.scanners import PollScanner
from spoolway.streaming.sink import RollingWriter
from spoolway.streaming.state import KeyedStateTable
from spoolway.streaming.steps import StepTables


class ScanFlow(ABC):
    """Base class for processing new and modified files from a stream of recorded or ``FolderWatcher`` polls."""

    def __init__(self, out: Folder, pattern: str | None = None):
        self._spark = out.spark
        self._wanted = name_matches(out.spark, "entry_name", pattern)
        self.scanner = PollScanner(out)

    def process(self, polls: DataFrame, step: str) -> None:
        with workspace(self._spark) as scratch:
            self._handle(
                self.scanner.scan(polls.where(self._wanted), step), step, scratch
            )

    @abstractmethod
    def _handle(self, changed_files: DataFrame, step: str, scratch: Folder) -> None: ...


class _ReadingFlow(ScanFlow):
    """Reads discovered files as UTF-8 text. Files that cannot be opened are logged in ``skipped``."""

    def __init__(self, source: Store, out: Folder, pattern: str | None = None):
        super().__init__(out, pattern)
        self._source = source
        self.skipped = StepTables(out.child("skipped"))

    def _handle(self, changed_files: DataFrame, step: str, scratch: Folder) -> None:
        read_result = read_text(
            changed_files.drop("entry_name", "byte_length"), self._source, scratch
        )
        run_concurrently(
            self._spark,
            lambda: self._take(read_result, step),
            lambda: self.skipped.put(step, lambda: read_result.failures),
        )

    @abstractmethod
    def _take(self, read_result: TextReadResult, step: str) -> None: ...


class TextFlow(_ReadingFlow):
    """Persists the lines of discovered files to tables."""

    def __init__(self, source: Store, out: Folder):
        super().__init__(source, out)
        self._texts = StepTables(out.child("text"))

    def lines(self) -> DataFrame | None:
        """Return all lines read so far, once per time a file was discovered, or None before the first poll."""
        pieces = self._texts.read()
        return None if pieces is None else explode_lines(pieces).drop("lines_before")

    def _take(self, read_result: TextReadResult, step: str) -> None:
        self._texts.put(step, lambda: read_result.pieces)


class IngestFlow(_ReadingFlow):
    """Ingests the lines of discovered files into rolling files, with one output folder per source directory."""

    def __init__(
        self,
        source: Store,
        out: Folder,
        policy: RollPolicy,
        pattern: str | None = TEXT_FILE_PATTERN,
    ):
        super().__init__(source, out, pattern)
        sink = directory_sink(policy)
        self.writer = RollingWriter(sink, out, arrange=sink.stream_of_text)

    def _take(self, read_result: TextReadResult, step: str) -> None:
        self.writer.write(read_result.pieces, step)


class TableFlow(_ReadingFlow):
    """Upserts CSV files into a typed table. Reprocessing a file replaces all its rows in a single step.

    Lines that do not match ``layout`` go to ``quarantine``. Deleting a source file does not delete its rows.
    """

    def __init__(self, source: Store, out: Folder, layout: Layout):
        super().__init__(source, out)
        self._layout = layout
        self._table = KeyedStateTable(out.child("records"), ["file_path"])
        self.quarantine = StepTables(out.child("quarantine"))

    def current(self) -> DataFrame | None:
        """Return valid records with ``file_path``, ``mtime_ms`` and ``line_no``, or None before the first poll."""
        table = self._table.read()
        return None if table is None else table.where("line_no IS NOT NULL")

    def _take(self, read_result: TextReadResult, step: str) -> None:
        lineage_cols = ["file_path", "mtime_ms", "line_no"]
        parsed_lines = pinned(
            parse_csv(
                read_result.lines().select(*lineage_cols, "line_text"), self._layout
            )
        )
        # A marker row (null line_no) per file ensures its old rows are replaced even if it has no valid records.
        latest_files = read_result.pieces.groupBy("file_path").agg(
            F.max("mtime_ms").alias("mtime_ms")
        )
        records = parsed_lines.where("ok").select(*lineage_cols, *self._layout)
        records = lookup_join(
            records, latest_files, latest_files.columns, ["line_no"], "inner"
        )
        run_concurrently(
            self._spark,
            lambda: self._table.upsert(
                step,
                lambda: records.unionByName(latest_files, allowMissingColumns=True),
            ),
            lambda: self.quarantine.put(
                step,
                lambda: parsed_lines.where("NOT ok").select(*lineage_cols, "line_text"),
            ),
        )
        self._table.tidy(step)


class FileCopyFlow(ScanFlow):
    """Copies discovered files to ``target_dir``, preserving their paths."""

    def __init__(self, source: Site, target: Site, target_dir: str, out: Folder):
        super().__init__(out)
        self._source = source
        self._target = target
        self._target_dir = target_dir
        self.log = StepTables(out.child("copy_log"))

    def fetched_files(self) -> DataFrame:
        """Return one row per target file, with its copy count and the details of its latest successful copy."""
        latest_copy = F.expr(
            "max(struct(polled_at AS last_polled_at, file_size, content_md5)) AS newest"
        )
        grouped_copies = (
            self.log.read().where("ok").groupBy("target_path", "source_path")
        )
        return grouped_copies.agg(
            F.expr("count(*) AS copy_count"), latest_copy
        ).selectExpr("* EXCEPT (newest)", "newest.*")

    def _handle(self, changed_files: DataFrame, step: str, scratch: Folder) -> None:
        self.log.put(
            step, lambda: self._copied(fetch_plan(changed_files, self._target_dir))
        )

    def _copied(self, plan: DataFrame) -> DataFrame:
        return copy_in_order(plan, self._source, self._target, ["polled_at"])


class VerifiedFetchFlow(FileCopyFlow):
    """A ``FileCopyFlow`` that compares each copy with its source block by block and marks mismatches as failed.

    The log also includes the source's ``block_count``.
    """

    def __init__(
        self,
        source: Site,
        target: Site,
        target_dir: str,
        out: Folder,
        block_size: int = DEFAULT_BLOCK_SIZE,
    ):
        super().__init__(source, target, target_dir, out)
        self._block_size = block_size

    def _copied(self, plan: DataFrame) -> DataFrame:
        comparison = compare_blocks(
            super()._copied(plan),
            self._source.store,
            self._target.store,
            self._block_size,
        )
        mismatch = F.expr(
            "IF(ok AND NOT is_identical, target_path || ' differs from ' || source_path, NULL)"
        )
        status_cols = {
            "ok": F.expr("ok AND is_identical"),
            "problem": F.coalesce(mismatch, "problem"),
            "message": F.coalesce(error_message(mismatch), "message"),
        }
        return comparison.withColumns(status_cols).drop("is_identical")


class ReadWriteFlow:
    """Reads each file in a stream of requests and writes it as the next numbered output file for its reader.

    Files are published atomically, so an interrupted file is reread from the beginning on restart.
    """

    def __init__(self, source: Store, out: Folder, home: str):
        self._spark = out.spark
        self._source = source
        self._home = home
        self._files = out.files
        self._progress = KeyedStateTable(out.child("progress"), ["reader_id"])
        self.manifests = StepTables(out.child("manifest"))
        self.skipped = StepTables(out.child("skipped"))

    def process(self, requests: DataFrame, step: str) -> None:
        if self._progress.steps.has(step):
            return
        previous_state = self._progress.around(requests, step)
        pending_requests = resolve_read_requests(requests, self._home)
        if previous_state is None:
            pending_requests = pending_requests.selectExpr("*", "0L AS files_written")
        else:
            pending_requests = lookup_join(
                pending_requests, previous_state, ["reader_id"], ["request_id"]
            )
            pending_requests = pending_requests.where(
                "last_request IS NULL OR request_id > last_request"
            )
            pending_requests = pending_requests.drop("last_request").fillna(
                {"files_written": 0}
            )
        with workspace(self._spark) as scratch:
            read_result = read_text(pending_requests, self._source, scratch)
            manifest, _ = run_concurrently(
                self._spark,
                lambda: self.manifests.put(
                    step,
                    lambda: self._write(read_result.pieces.where("line_count > 0")),
                ),
                lambda: self.skipped.put(
                    step, lambda: read_result.failures.drop("files_written")
                ),
            )
        self._progress.revise(
            step, lambda: self._advance(previous_state, requests, manifest)
        )
        self._progress.tidy(step)

    def _write(self, pieces: DataFrame) -> DataFrame:
        numbered_pieces = (
            OrderedFrame.of(
                pieces,
                ["reader_id"],
                ["request_id", "lines_before"],
                weight=F.col("line_count"),
            )
            .running(files_so_far=count(F.expr("lines_before = 0")))
            .rows.selectExpr(
                "reader_id",
                "files_written + files_so_far - 1 AS file_num",
                "request_id",
                "file_path AS source_path",
                "lines_before",
                "line_count AS row_count",
                "binary(text) AS data",
            )
            .withColumn(
                "path",
                build_key_path(
                    "reader_id", F.expr("concat('output', file_num, '.txt')")
                ),
            )
        )
        return write_pieces(
            numbered_pieces, self._files, ["reader_id", "file_num"], ["lines_before"]
        )

    @staticmethod
    def _advance(
        previous_state: DataFrame | None, requests: DataFrame, manifest: DataFrame
    ) -> DataFrame:
        state_updates = requests.selectExpr(
            "reader_id", "request_id AS last_request", "0L AS files_written"
        ).unionByName(
            manifest.selectExpr(
                "reader_id",
                "request_id AS last_request",
                "file_num + 1 AS files_written",
            )
        )
        combined_state = (
            state_updates
            if previous_state is None
            else state_updates.unionByName(previous_state)
        )
        return combined_state.groupBy("reader_id").agg(
            *(F.max(name).alias(name) for name in ("last_request", "files_written"))
        )
