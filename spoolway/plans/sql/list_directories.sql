SELECT operator_id, row_number() OVER (PARTITION BY operator_id ORDER BY mtime_ms, file_path) AS list_no,
       file_path, byte_length, mtime_ms
FROM resolved_operators JOIN stored_entries ON dir_path = path
WHERE op_kind = 'scan' AND store = 'remote' AND NOT is_dir
