WITH actions AS (
    SELECT *, CASE WHEN remote IS NULL THEN 'extra'
                   WHEN remote.size IS NULL OR EXISTS (
                       SELECT 1 FROM local_files AS taken
                       WHERE if(taken.is_dir, taken.file_path = '/edge/mirror/' || rel_path,
                                prefix('/edge/mirror/' || rel_path, taken.file_path || '/'))) THEN 'failed'
                   WHEN mirror IS NULL THEN 'added'
                   WHEN mirror.size = remote.size AND remote.mtime_ms <= mirror.mtime_ms THEN 'kept'
                   ELSE 'updated' END AS sync_action
    FROM mirror_pairs
)
SELECT rel_path, sync_action, octet_length(content) AS file_size, md5(content) AS content_md5
FROM (SELECT *, if(sync_action IN ('added', 'updated'), remote.file_bytes, mirror.file_bytes) AS content FROM actions)
