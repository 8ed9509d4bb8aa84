SELECT operator_id, job_id,
       CASE WHEN path_param IS NULL AND NOT has_input THEN 'no_file'
            WHEN path_param IS NOT NULL AND has_input THEN 'file_and_input'
            WHEN init_delay < 0 THEN 'bad_delay' WHEN has_input THEN 'ok' WHEN is_dir IS NULL THEN 'missing'
            WHEN is_dir THEN 'is_directory' WHEN file_bytes IS NULL THEN 'unreadable' ELSE 'ok' END AS finding
FROM resolved_operators LEFT JOIN remote_files ON file_path = path
WHERE op_kind = 'source'
