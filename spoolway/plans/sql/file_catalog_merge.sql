SELECT dir_path, entry_name, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
       arg_max(byte_length, polled_at) AS byte_length, arg_max(mtime_ms, polled_at) AS mtime_ms,
       count(DISTINCT (mtime_ms, byte_length)) AS version_count, bool_or(next_poll IS NULL) AS is_present
FROM polled_files JOIN polls USING (dir_path, polled_at)
GROUP BY dir_path, entry_name
