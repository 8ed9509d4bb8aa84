SELECT * EXCLUDE (closed_by) FROM files_by_bytes
