SELECT dir_path, entry_name, mtime_ms, min(polled_at) AS first_seen, min(cursor_ms) AS cursor_ms,
       bool_or(by_pair) AS caught_by_name,
       NOT bool_or(bool_or(by_time)) OVER (PARTITION BY dir_path, entry_name) AS never_emitted
FROM scanned_files
GROUP BY dir_path, entry_name, mtime_ms
QUALIFY NOT bool_or(by_time)
