SELECT file_path AS source_path, '/user/flow/work/' || base_name AS target_path, size IS NOT NULL AS ok,
       size AS file_size,
       size || ' bytes successfully copied from ' || file_path || ' to dfs://nn1.example:8020' || target_path
           || ' .' AS message,
       ok AND row_number() OVER (PARTITION BY base_name, ok ORDER BY mtime_ms DESC, file_path DESC) = 1 AS is_final
FROM stored_entries
WHERE store = 'local' AND NOT is_dir
