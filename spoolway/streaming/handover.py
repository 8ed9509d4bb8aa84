"""Publish completed files to a directory that a downstream consumer scans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, run_concurrently, workspace
from spoolway.functions.paths import normalise_path
from spoolway.operators.deployed_sinks import build_file_name, build_temp_path
from spoolway.operators.joins import lookup_join
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.sinks import FileSink
from spoolway.operators.writer import build_key_path
from spoolway.schemas import OPERATOR_CONFIGS_SCHEMA, require_columns
from spoolway.sources.blocks import checksums
from spoolway.sources.listing import poll_folders
from spoolway.streaming.scanners import PollScanner
from spoolway.streaming.sink import RollingWriter
from spoolway.streaming.steps import StepTables


@dataclass(frozen=True, kw_only=True)
class _PerKeyTempFileSink(FileSink):
    """A sink that looks up each key's ``temp_file`` template in the ``settings`` table."""

    settings: DataFrame

    def with_names(self, pieces: DataFrame) -> DataFrame:
        """Add file names, using the sink's default temp path if a key's is invalid or in the output directory."""
        named = lookup_join(
            super().with_names(pieces), self.settings, ["sink_id"], ["file_num"]
        )
        named = named.withColumn("temp_name", build_file_name("temp_file"))
        key_temp_path = build_temp_path()
        is_outside_output = ~normalise_path(key_temp_path).rlike("^/[^/]+/out(/|$)")
        return named.withColumn(
            "temp_path",
            F.when(is_outside_output, key_temp_path).otherwise(F.col("temp_path")),
        )


class WriteAndScanFlow:
    """Writes the streams of sinks configured with a ``temp_file`` and scans the published files.

    Each file is written to its sink's temp path and renamed into ``files/<sink>/out`` once complete. After every
    batch, a scanner lists these directories and reads new files into ``received``. A sink that runs with its own
    checkpoints cannot have a ``temp_file``; it is excluded and reported in ``refused``.
    """

    def __init__(self, configs: DataFrame, out: Folder, policy: RollPolicy):
        require_columns(configs, OPERATOR_CONFIGS_SCHEMA, "operator settings")
        sink_configs = configs.where(
            "op_kind = 'sink' AND temp_file != ''"
        ).withColumnRenamed("operator_id", "sink_id")
        sink_configs = sink_configs.select(
            "sink_id", "temp_file", "time_format", "runtime", "is_consistent"
        )
        self._settings, _ = run_concurrently(
            out.spark,
            lambda: out.save(
                "settings", sink_configs.where("is_consistent IS NOT TRUE")
            ),
            lambda: out.save(
                "refused",
                sink_configs.where("is_consistent").select("sink_id", "temp_file"),
            ),
        )
        templates = {
            "template": "out/output-%FILENUM.txt",
            "temp_file": "unfinished/%FILENUM",
        }
        self.writer = RollingWriter(
            _PerKeyTempFileSink(**templates, policy=policy, settings=self._settings),
            out,
        )
        self._out, self._scanner = out, PollScanner(out)
        self.received = StepTables(out.child("received"))

    def process(self, batch: DataFrame, step: str) -> None:
        self.writer.write(
            lookup_join(
                batch, self._settings.select("sink_id"), ["sink_id"], ["seq"], "inner"
            ),
            step,
        )
        self._receive(step)

    def finish(self) -> DataFrame | None:
        """End the stream: publish any open files and return one row per received file."""
        if self.writer.finish() is not None:
            self._receive(self.writer.last_step())
        return self.received.read()

    def _receive(self, step: str) -> None:
        folders = self._settings.select(
            build_key_path("sink_id", F.lit("out")).alias("dir_path")
        )
        with workspace(self._out.spark):
            new_files = self._scanner.scan(poll_folders(folders, self._out.files), step)
            self.received.put(
                step, lambda: checksums(new_files.select("file_path"), self._out.files)
            )
