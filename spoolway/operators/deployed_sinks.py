"""A single ``FileSink`` for all sinks in an operator config table, for batch and streaming use."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.functions.paths import resolve_configured_path, is_file_name
from spoolway.functions.templates import RUNTIME_COLUMNS, expand_template, format_time
from spoolway.operators.deployments import get_sink_rule_violations
from spoolway.operators.joins import lookup_join
from spoolway.operators.ordering import OrderedFrame
from spoolway.operators.rolling import roll_files
from spoolway.operators.sinks import FileSink
from spoolway.operators.writer import build_key_path
from spoolway.schemas import (
    OPERATOR_CONFIGS_SCHEMA,
    SINK_TUPLES_SCHEMA,
    require_columns,
)

# Violating any of these rules makes a sink's file naming or rolling policy ambiguous.
_BLOCKING_RULES = ["no_name", "two_limits", "negative_limit"]


def build_file_name(template_column: str = "path_param") -> Column:
    """Build a file's name from its ``file_num``, its first ``ts`` and its sink's config."""
    return expand_template(
        template_column, "file_num", format_time("ts", "time_format"), RUNTIME_COLUMNS
    )


def build_temp_path() -> Column:
    """Build the path of ``temp_name`` in the sink's directory; null if invalid or the sink cannot use temp files."""
    path = build_key_path("sink_id", "temp_name")
    return F.when(is_file_name(path) & F.expr("is_consistent IS NOT TRUE"), path)


@dataclass(frozen=True, kw_only=True)
class DeployedSinks(FileSink):
    """Writes each sink's rows as UTF-8 using that sink's rolling limit, marker setting and name templates."""

    configs: DataFrame

    def __post_init__(self) -> None:
        require_columns(self.configs, OPERATOR_CONFIGS_SCHEMA, "operator settings")

    @property
    def names_can_repeat(self) -> bool:
        return True

    def check(self, df: DataFrame) -> None:
        require_columns(df, SINK_TUPLES_SCHEMA, "sink rows")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rejected sinks with a ``reason``: an unusable config, or input rows without a config."""
        configured_sinks = self._assessed().select("sink_id", "reason")
        all_sinks = (
            df.select("sink_id").distinct().join(configured_sinks, "sink_id", "full")
        )
        return all_sinks.fillna({"reason": "no_settings"}).where("reason != ''")

    def left_out(self, df: DataFrame) -> DataFrame:
        with_reasons = lookup_join(
            df, self._assessed().select("sink_id", "reason"), ["sink_id"], ["seq"]
        )
        rejected_rows = with_reasons.fillna({"reason": "no_settings"}).where(
            "reason != '' AND NOT is_marker"
        )
        return rejected_rows.dropDuplicates(["sink_id", "seq"])

    def stream(self, df: DataFrame, keep_markers: bool = False) -> OrderedFrame:
        self.check(df)
        policies = self._usable().selectExpr(
            "sink_id",
            "coalesce(tuples_per_file, 0) AS rows_per_file",
            "coalesce(bytes_per_file, 0) AS bytes_per_file",
            "coalesce(time_per_file, 0) AS seconds_per_file",
            "close_on_marker IS TRUE AS close_on_marker",
        )
        with_policies = lookup_join(df, policies, ["sink_id"], ["seq"], "inner")
        return super().stream(
            with_policies.where(f"NOT is_marker OR close_on_marker OR {keep_markers}"),
            keep_markers=True,
        )

    def pieces(self, stream: OrderedFrame, split_by: Sequence[str] = ()) -> DataFrame:
        return roll_files(stream, None, split_by=split_by)

    def with_names(self, pieces: DataFrame) -> DataFrame:
        named_pieces = lookup_join(
            pieces, self._usable(), ["sink_id"], ["file_num"], "inner"
        )
        named_pieces = named_pieces.withColumns(
            {"file_name": build_file_name(), "temp_name": build_file_name("temp_file")}
        )
        path = F.concat_ws(
            "", F.lit("/"), "sink_id", resolve_configured_path("file_name", "/")
        )
        return named_pieces.withColumns({"path": path, "temp_path": build_temp_path()})

    def _pieces_in_place(self, stream: OrderedFrame) -> None:
        """Disable in-place writes, since files that share a temporary path must be handled by the same task."""

    def _assessed(self) -> DataFrame:
        violations = F.array_join(
            F.array_intersect(get_sink_rule_violations(), F.lit(_BLOCKING_RULES)), ", "
        )
        sinks = self.configs.where("op_kind = 'sink'").withColumnRenamed(
            "operator_id", "sink_id"
        )
        return sinks.withColumn(
            "reason", F.when(F.col("has_input"), "named_by_rows").otherwise(violations)
        )

    def _usable(self) -> DataFrame:
        return self._assessed().where("reason = ''")
