WITH earlier AS (
    SELECT dir_path, next_poll AS polled_at, entry_name, byte_length AS old_length, mtime_ms AS old_mtime
    FROM polled_files JOIN polls USING (dir_path, polled_at)
    WHERE next_poll IS NOT NULL
)
SELECT dir_path, polled_at, entry_name,
       CASE WHEN old_length IS NULL THEN 'added' WHEN byte_length IS NULL THEN 'removed'
           ELSE 'modified' END AS change_kind,
       old_length, byte_length AS new_length
FROM earlier FULL JOIN polled_files USING (dir_path, polled_at, entry_name)
WHERE old_length IS DISTINCT FROM byte_length OR old_mtime <> mtime_ms
