SELECT file_path AS source_path, polled_at, '/edge/data/fetched' || file_path AS target_path, size IS NOT NULL AS ok,
       size AS file_size,
       size || ' bytes successfully copied from dfs://nn1.example:8020' || file_path || ' to ' || target_path
           || ' .' AS message
FROM scanned_files LEFT JOIN (SELECT file_path, size FROM stored_entries WHERE store = 'remote') USING (file_path)
WHERE by_time
