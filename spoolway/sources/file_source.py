"""File source that reads a single file, or the files listed in a DataFrame, as lines or blocks."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolway.folders import Folder
from spoolway.functions.charsets import READABLE_CHARSETS
from spoolway.sources.blocks import DEFAULT_BLOCK_SIZE, probe_files, read_blocks
from spoolway.sources.text import TextReadResult, read_text
from spoolway.storage import Store


@dataclass(frozen=True)
class FileSource:
    """Reads either a fixed ``file`` or the ``file_path`` in each row of ``names``, after ``init_delay`` seconds.

    A fixed file that cannot be opened raises an error. An invalid path in ``names`` only skips that row.
    """

    store: Store
    file: str | None = None
    names: DataFrame | None = None
    init_delay: float = 0.0

    def __post_init__(self) -> None:
        if (self.file is None) == (self.names is None):
            raise ValueError("give a file source exactly one of file and names")
        if not self.init_delay >= 0:
            raise ValueError("init_delay must not be negative")

    def text(self, table_folder: Folder, charset: str = "UTF-8") -> TextReadResult:
        """Read the files as text in one charset; see ``read_text``."""
        if charset.upper() not in READABLE_CHARSETS:
            raise ValueError(
                f"cannot read {charset!r}; the charsets are {', '.join(READABLE_CHARSETS)}"
            )
        return read_text(
            self._files(table_folder.spark),
            self.store,
            table_folder,
            charset=F.lit(charset),
        )

    def blocks(
        self, spark: SparkSession, block_size: int = DEFAULT_BLOCK_SIZE
    ) -> DataFrame:
        """Read the files as ``block_bytes``, with 0-based ``block_no`` and ``byte_offset``."""
        files = self._files(spark)
        probed_files = probe_files(files, self.store)
        ranges = probed_files.selectExpr(
            *files.columns, "0L AS start", "file_length AS stop", "_version"
        )
        blocks = read_blocks(ranges, self.store, block_size)
        return blocks.withColumn("block_no", F.expr(f"byte_offset DIV {block_size}"))

    def _files(self, spark: SparkSession) -> DataFrame:
        time.sleep(self.init_delay)
        if self.names is not None:
            return self.names
        self.store.open(self.file).close()
        return spark.range(1).select(F.lit(self.file).alias("file_path"))
