-- Each copy request once, with its paths, and whether it is possible in the stores as they are.
WITH named AS (
    SELECT DISTINCT *, if(is_upload, 'local', 'remote') AS source_store,
           if(is_upload, 'remote', 'local') AS target_store,
           if(prefix(local_file, '/'), '', '/edge/data/')
               || if(remote_file <> '', nullif(local_file, ''), NULL) AS here,
           if(prefix(remote_file, '/'), '', '/user/flow/') || if(here IS NULL, NULL, remote_file) AS there,
           if(is_upload, here, there) AS source_path, if(is_upload, there, here) AS destination
    FROM copy_requests
), aimed AS (
    SELECT named.*, CASE WHEN suffix(destination, '/') OR is_dir
                         THEN regexp_replace(destination, '/$', '') || regexp_extract(source_path, '/[^/]*$')
                         ELSE destination END AS target_path
    FROM named LEFT JOIN stored_entries ON store = target_store AND file_path = destination
)
SELECT aimed.*, target.file_path IS NOT NULL AS target_exists,
       source.size IS NOT NULL AND target.is_dir IS NOT TRUE AND NOT EXISTS (
           SELECT 1 FROM stored_entries AS above
           WHERE above.store = target_store AND NOT above.is_dir AND prefix(target_path, above.file_path || '/')) AS ok,
       source.size
FROM aimed
LEFT JOIN stored_entries AS source ON source.store = source_store AND source.file_path = source_path
LEFT JOIN stored_entries AS target ON target.store = target_store AND target.file_path = target_path
