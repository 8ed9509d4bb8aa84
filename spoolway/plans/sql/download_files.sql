SELECT request_id, source_path, target_path, ok, if(ok, size, NULL) AS file_size,
       file_size || ' bytes successfully copied from dfs://nn1.example:8020' || source_path
           || ' to ' || target_path || ' .' AS message
FROM planned_copies
WHERE NOT is_upload
