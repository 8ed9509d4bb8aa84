-- Each control row with the directory that it names and the one that was current before it.
WITH orders AS (
    SELECT DISTINCT *,
           if(prefix(dir_name, '/'), '', '/user/flow/') || regexp_replace(nullif(dir_name, ''), '(.)/$',
               '\1') AS dir_path
    FROM scan_controls
)
SELECT orders.*, is_dir, lag(if(is_dir, dir_path, NULL) IGNORE NULLS) OVER in_order AS previous_dir,
       bool_or(is_dir IS NOT TRUE) OVER in_order AS strict_stopped
FROM orders LEFT JOIN remote_files ON file_path = dir_path
WINDOW in_order AS (PARTITION BY scanner_id ORDER BY sent_at, control_id)
