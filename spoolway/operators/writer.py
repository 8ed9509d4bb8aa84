"""Write pieces to files with exact names.

Rows are sorted, formatted, packed and compressed in parallel upstream. The single task that writes a file
does only the work that cannot be parallelised: streaming the pieces into it and computing its MD5 checksum.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Sequence
from enum import Enum, auto
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spoolway.folders import Folder, save_with_metrics, pinned, workspace
from spoolway.functions.paths import ColumnOrName, child, is_file_name, normalise_path
from spoolway.operators.chunks import CHUNK_COLUMN
from spoolway.operators.claims import flag_path_conflicts
from spoolway.operators.ordering import mark_last
from spoolway.operators.spooling import (
    SPOOL_ADDRESS_COLUMN,
    load_spooled_pieces,
    spool_pieces,
)
from spoolway.storage import FileCreateError, Store
from spoolway.tasks import repartition_work

_RESULT_SCHEMA = "file_size bigint, content_md5 string, status string, problem string"
_FILES_PER_BATCH = 4096
_BATCH_BYTES = 4 << 20
_MAX_BUFFERED_BYTES = 160 << 20

_log = logging.getLogger(__name__)


class ShuffleStrategy(Enum):
    """How pieces reach the task that writes their file."""

    IN_PLACE = (
        auto()
    )  # Pieces come directly from packing an unchunked stream, so no shuffle is needed.
    SHUFFLE = auto()  # For files with a size limit.
    SPOOL = auto()  # For files of unbounded size; see ``spooling``.


def build_key_path(key: ColumnOrName, name: ColumnOrName) -> Column:
    """Build the path of ``name`` in the directory for ``key``, which is an ID or a path."""
    return child(F.regexp_replace(F.concat_ws("", key), r"\A/?", "/"), name)


def write_pieces(
    pieces: DataFrame,
    store: Store,
    file_keys: Sequence[str],
    order_by: Sequence[str],
    strategy: ShuffleStrategy = ShuffleStrategy.SPOOL,
) -> DataFrame:
    """Write one file per ``file_keys`` group to ``path``, concatenating its pieces' ``data`` sorted by ``order_by``.

    Files are written when the result is evaluated, so save it exactly once, inside a ``workspace``.
    The result has one row per file: the first piece's columns, with order columns renamed to ``first_<name>``;
    the first ``closed_by`` set on any piece; the overall ``row_count``, ``file_size`` and ``content_md5``; and a
    ``status``:

    'written'
        The file was written in full, overwriting any existing file.
    'replaced'
        ``is_final`` is false: a later file has the same path, so only this file's metrics are computed.
    'failed'
        The path cannot be created or ``is_displaced`` is true; see ``problem``. Any other error fails the task.

    A file with a ``temp_path`` is written there first. Files that share a ``temp_path`` are written sequentially.
    """
    metadata_fields = [
        field
        for field in pieces.schema
        if field.name not in ("data", SPOOL_ADDRESS_COLUMN)
    ]
    schema = StructType(metadata_fields + StructType.fromDDL(_RESULT_SCHEMA).fields)
    arrow_schema = to_arrow_schema(schema)
    if strategy is ShuffleStrategy.SPOOL:
        pieces = spool_pieces(pieces)
    if strategy is not ShuffleStrategy.IN_PLACE:
        partition_keys = (
            [F.coalesce("temp_path", "path")]
            if "temp_path" in pieces.columns
            else file_keys
        )
        pieces = repartition_work(pieces, *partition_keys).sortWithinPartitions(
            *file_keys, *order_by
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_pieces = load_spooled_pieces(
            piece for batch in batches for piece in batch.to_pylist()
        )
        results = filter(
            None,
            (
                _write_file(store, group)
                for _, group in groupby(sorted_pieces, itemgetter(*file_keys))
            ),
        )
        while result_batch := list(islice(results, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(result_batch, arrow_schema)

    return pieces.mapInArrow(write_partition, schema).withColumnsRenamed(
        {name: f"first_{name}" for name in order_by}
    )


def write_chunks(
    pieces: DataFrame,
    store: Store,
    file_keys: Sequence[str],
    order_by: Sequence[str],
    strategy: ShuffleStrategy,
) -> DataFrame:
    """Write pieces that come directly from packing a chunked stream; see ``write_pieces``.

    Requires the chunk and ``opens`` columns. A file contained in one chunk is written directly by that chunk's
    task. Pieces of files that cross a chunk boundary are shuffled using ``strategy``.
    """
    schema = StructType(
        pieces.schema.fields + StructType.fromDDL(_RESULT_SCHEMA).fields
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in _write_or_forward_pieces(
            (piece for batch in batches for piece in batch.to_pylist()),
            store,
            file_keys,
        ):
            rows.append(row)
            batch_bytes += len(row["data"] or b"")
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _FILES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    results = pinned(
        pieces.mapInArrow(write_partition, schema).drop(CHUNK_COLUMN, "opens")
    )
    pending_pieces = results.where("status IS NULL").select(
        pieces.drop(CHUNK_COLUMN, "opens").columns
    )
    processed_files = (
        results.where("status IS NOT NULL")
        .drop("data")
        .withColumnsRenamed({name: f"first_{name}" for name in order_by})
    )
    return processed_files.unionByName(
        write_pieces(pending_pieces, store, file_keys, order_by, strategy)
    )


def _write_or_forward_pieces(
    pieces: Iterator[dict], store: Store, file_keys: Sequence[str]
) -> Iterator[dict]:
    """Write files known to be complete within a chunk and forward the remaining pieces.

    A file that starts in a chunk is buffered until the next file in that chunk confirms that it has ended.
    """
    buffered: list[dict] = []
    for (chunk_id, *_), group in groupby(pieces, itemgetter(CHUNK_COLUMN, *file_keys)):
        yield from (
            filter(None, [_write_file(store, iter(buffered))])
            if buffered and buffered[0][CHUNK_COLUMN] == chunk_id
            else buffered
        )
        buffered, total_bytes = [], 0
        if chunk_id < 0:
            yield from filter(None, [_write_file(store, group)])
        for piece in group:
            total_bytes += len(piece["data"])
            if (buffered or piece["opens"]) and total_bytes <= _MAX_BUFFERED_BYTES:
                buffered.append(piece)
            else:
                yield from (*buffered, piece)
                buffered = []
    yield from buffered


def _write_file(store: Store, pieces: Iterator[dict]) -> dict | None:
    """Stream one file's pieces to the store. No file is created if the pieces contain only markers."""
    first_piece = next((piece for piece in pieces if piece["row_count"]), None)
    if first_piece is None:
        return None
    result = first_piece | {
        "data": None,
        "row_count": 0,
        "file_size": 0,
        "status": "replaced",
        "problem": None,
    }
    digest = hashlib.md5(usedforsecurity=False)

    def update_metrics(piece: dict) -> None:
        digest.update(piece["data"])
        result["row_count"] += piece["row_count"]
        result["file_size"] += len(piece["data"])
        result["closed_by"] = result.get("closed_by") or piece.get("closed_by")

    remaining = chain([first_piece], pieces)
    if result.get("is_displaced"):
        result["status"], result["problem"] = (
            "failed",
            f"{result['path']} lies above or below an earlier file",
        )
    elif result.get("is_final", True):
        try:
            with store.publish(
                result["path"], temp_path=result.get("temp_path")
            ) as handle:
                for piece in remaining:
                    update_metrics(piece)
                    handle.write(piece["data"])
            result["status"] = "written"
        except FileCreateError as error:
            result["status"], result["problem"] = "failed", str(error)
    for unwritten_piece in remaining:
        update_metrics(unwritten_piece)
    return result | {"content_md5": digest.hexdigest()}


def resolve_path_conflicts(files: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Resolve ``path`` conflicts between files, ordered by the ``order_by`` columns.

    Paths are normalised as in the store, so ``a``, ``/a`` and ``./a`` are equal. A file ``is_displaced`` if an earlier
    file's path is an ancestor or descendant of its own, and ``is_final`` if no later file has the same path.
    """
    files = files.withColumn(
        "_place", F.when(is_file_name("path"), normalise_path("path"))
    )
    flagged_files = flag_path_conflicts(files, F.col("_place"), order_by).withColumn(
        "_place", F.coalesce("_place", "path")
    )
    return mark_last(flagged_files, ["_place"], order_by, "is_final").drop("_place")


def write_named_files(
    pieces: DataFrame,
    files: DataFrame,
    store: Store,
    file_keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Like ``write_pieces``, where ``files`` has one row per file with its keys, ``path`` and conflict flags."""
    pieces = spool_pieces(pieces)
    if "temp_path" not in files.columns:
        # Repartition by the writer's keys so that the join and the write share one shuffle.
        pieces = repartition_work(pieces, *file_keys)
    return write_pieces(pieces.join(files, list(file_keys)), store, file_keys, order_by)


def save_manifest(output: Folder, files: DataFrame) -> DataFrame:
    """Execute the writes and save a manifest partitioned by status; ``status=written`` lists the output files.

    Logs a warning if any file was replaced or failed.
    """
    save = partial(output.save, "manifest", partition_by=["status"])
    manifest, unwritten_count = save_with_metrics(
        files, "count_if(status != 'written')", save=save
    )
    if unwritten_count:
        _log.warning(
            "%d files were replaced or could not have their name; see %s/manifest",
            unwritten_count,
            output.uri,
        )
    return manifest


def write_files(
    pieces: DataFrame, output: Folder, file_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Write pieces under ``output/files``, then save and return the manifest."""
    with workspace(output.spark):
        return save_manifest(
            output, write_pieces(pieces, output.files, file_keys, order_by)
        )
