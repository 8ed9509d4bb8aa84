SELECT control_id, scanner_id,
       CASE WHEN dir_path IS NULL THEN 'empty' WHEN is_dir IS NULL THEN 'missing' WHEN NOT is_dir THEN 'not_directory'
            WHEN dir_path = previous_dir THEN 'same' ELSE 'switched' END AS status,
       if(is_dir, dir_path, previous_dir) AS active_dir, strict_stopped
FROM assessed_controls
