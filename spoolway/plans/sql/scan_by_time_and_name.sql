SELECT dir_path, row_number() OVER (PARTITION BY dir_path ORDER BY pair) AS emit_no, polled_at, file_path, mtime_ms
FROM scanned_files
WHERE by_pair
