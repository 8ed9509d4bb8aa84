"""Table schemas for file flows, and schema validation for job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The contents of a store, one row per file or directory.
CATALOG_SCHEMA = "file_path string, is_dir boolean, byte_length bigint, mtime_ms bigint, is_readable boolean"

REMOTE_FILES_SCHEMA = (
    "file_path string, is_dir boolean, mtime_ms bigint, byte_length bigint, replicas int, "
    "charset_name string, file_bytes binary"
)
LOCAL_FILES_SCHEMA = (
    "file_path string, is_dir boolean, mtime_ms bigint, file_bytes binary"
)
DIR_LISTINGS_SCHEMA = (
    "dir_path string, polled_at timestamp_ntz, entry_name string, is_dir boolean, "
    "byte_length bigint, mtime_ms bigint"
)
OPERATOR_CONFIGS_SCHEMA = (
    "operator_id bigint, job_id bigint, op_kind string, has_input boolean, is_consistent boolean, "
    "fs_uri string, path_param string, name_pattern string, strict_mode boolean, sleep_time double, "
    "init_delay double, temp_file string, time_format string, charset_name string, bytes_per_file bigint, "
    "tuples_per_file bigint, time_per_file double, close_on_marker boolean, "
    "runtime struct<host_name: string, process_name: string, element_no: bigint, launch_count: int>"
)
SCAN_CONTROLS_SCHEMA = (
    "control_id bigint, scanner_id bigint, sent_at timestamp_ntz, dir_name string"
)
READ_REQUESTS_SCHEMA = (
    "request_id bigint, reader_id bigint, requested_at timestamp_ntz, file_name string"
)
READ_CHECKPOINTS_SCHEMA = (
    "checkpoint_id bigint, reader_id bigint, taken_at timestamp_ntz, file_path string, "
    "is_binary boolean, lines_done bigint, bytes_done bigint"
)
SINK_TUPLES_SCHEMA = "seq bigint, sink_id bigint, ts timestamp_ntz, is_marker boolean, raw_name string, line_text string"
FEED_RECORDS_SCHEMA = (
    "record_id bigint, feed_id bigint, message string, an_int int, a_float double"
)
COPY_REQUESTS_SCHEMA = (
    "request_id bigint, copier_id bigint, requested_at timestamp_ntz, is_upload boolean, "
    "local_file string, remote_file string, allow_overwrite boolean, delete_source boolean"
)
TRANSFER_LOG_SCHEMA = "log_id bigint, copier_id bigint, finished_at timestamp_ntz, message string, elapsed_ms bigint"
FILE_VERSIONS_SCHEMA = (
    "version_id bigint, changed_at timestamp_ntz, dir_path string, entry_name string, "
    "mtime_ms bigint, file_bytes binary"
)

TABLE_SCHEMAS = {
    "remote_files": REMOTE_FILES_SCHEMA,
    "local_files": LOCAL_FILES_SCHEMA,
    "dir_listings": DIR_LISTINGS_SCHEMA,
    "operator_configs": OPERATOR_CONFIGS_SCHEMA,
    "scan_controls": SCAN_CONTROLS_SCHEMA,
    "read_requests": READ_REQUESTS_SCHEMA,
    "read_checkpoints": READ_CHECKPOINTS_SCHEMA,
    "sink_tuples": SINK_TUPLES_SCHEMA,
    "feed_records": FEED_RECORDS_SCHEMA,
    "copy_requests": COPY_REQUESTS_SCHEMA,
    "transfer_log": TRANSFER_LOG_SCHEMA,
    "file_versions": FILE_VERSIONS_SCHEMA,
}


def require_columns(df: DataFrame, schema: str, input_name: str) -> None:
    """Raise ``ValueError`` unless ``df`` has every column of ``schema`` with the expected type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{input_name}: {'; '.join(mismatches)}")
