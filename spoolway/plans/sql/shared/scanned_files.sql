-- Each listed file, and whether a scan emits it: by time or by (time, name), among all or only text files.
SELECT *, greatest(0, max(mtime_ms) OVER earlier) AS cursor_ms,
       mtime_ms > cursor_ms AS by_time,
       pair > greatest({'mtime': 0, 'name': ''}, max(pair) OVER earlier) AS by_pair,
       is_text AND mtime_ms > greatest(0, max(if(is_text, mtime_ms, NULL)) OVER earlier) AS text_by_time,
       is_text AND pair > greatest({'mtime': 0, 'name': ''}, max(if(is_text, pair, NULL)) OVER earlier) AS text_by_pair
FROM polled_files
WINDOW earlier AS (PARTITION BY dir_path ORDER BY polled_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
