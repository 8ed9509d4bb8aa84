SELECT rel_path, remote.size AS remote_size, mirror.size AS local_size,
       CASE WHEN mirror IS NULL THEN 'remote_only' WHEN remote IS NULL THEN 'local_only'
            WHEN remote_size IS NULL OR local_size IS NULL THEN 'unreadable'
            WHEN remote_size <> local_size THEN 'size_differs'
            WHEN remote.file_bytes <> mirror.file_bytes THEN 'content_differs' ELSE 'same' END AS status
FROM mirror_pairs
