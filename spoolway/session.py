"""SparkSession builder with the library's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None,
    local_memory: str = "4g",
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session on the master set by ``spark-submit``, or in local mode if ``local_cores`` is given."""
    builder = SparkSession.builder.appName("spoolway").config(map=_DEFAULTS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
        builder = builder.config("spark.driver.memory", local_memory)
    return builder.config(map=dict(options or {})).getOrCreate()
