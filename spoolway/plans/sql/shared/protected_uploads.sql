SELECT request_id, source_path, target_path,
       CASE WHEN NOT ok THEN 'failed'
            WHEN NOT target_exists AND request_id = min(request_id) OVER (PARTITION BY target_path, ok) THEN 'created'
            WHEN allow_overwrite THEN 'replaced' ELSE 'conflict' END AS status,
       if(status IN ('created', 'replaced'), size, NULL) AS file_size
FROM planned_copies
WHERE is_upload
