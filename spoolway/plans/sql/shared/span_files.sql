-- The files in the polls that a scanner sees between two switches of directory.
WITH spans AS (
    SELECT *, lead(sent_at) OVER (PARTITION BY scanner_id ORDER BY sent_at, control_id) AS ends_at
    FROM assessed_controls
    WHERE is_dir AND dir_path IS DISTINCT FROM previous_dir
)
SELECT scanner_id, control_id, sent_at, polled_at, entry_name, file_path, mtime_ms, is_text
FROM spans JOIN polls USING (dir_path) JOIN polled_files USING (dir_path, polled_at)
WHERE if(polled_at <= sent_at, next_poll > sent_at, polled_at < ends_at) IS NOT FALSE
