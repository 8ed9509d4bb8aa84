SELECT dir_path, polled_at, count(pair) AS emitted_count,
       coalesce((max(max(pair)) OVER so_far).mtime, 0) AS last_mtime_ms,
       coalesce((max(max(pair)) OVER so_far).name, '') AS last_name,
       (sum(count(pair)) OVER (PARTITION BY dir_path) - sum(count(pair)) OVER so_far)::BIGINT AS replay_count
FROM polls LEFT JOIN (SELECT * FROM scanned_files WHERE by_pair) USING (dir_path, polled_at)
GROUP BY dir_path, polled_at
WINDOW so_far AS (PARTITION BY dir_path ORDER BY polled_at)
