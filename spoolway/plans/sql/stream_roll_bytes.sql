SELECT * FROM files_by_bytes
