WITH RECURSIVE scans(operator_id, dir_path, scan_no, since, wait, sleep) AS (
    SELECT operator_id, dir_path, 0::BIGINT, min(polled_at), coalesce(init_delay, 0) AS wait,
           coalesce(sleep_time, 5) AS sleep
    FROM resolved_operators JOIN polls ON dir_path = path
    WHERE op_kind = 'scan' AND wait >= 0 AND sleep >= 0 AND isfinite(wait) AND isfinite(sleep)
    GROUP BY operator_id, dir_path, wait, sleep
    UNION ALL
    SELECT operator_id, dir_path, scan_no + 1, min(polled_at), sleep, sleep
    FROM scans JOIN polls USING (dir_path)
    WHERE date_diff('microsecond', since, polled_at) / 1e6 >= wait AND (scan_no = 0 OR polled_at > since)
    GROUP BY operator_id, dir_path, scan_no, sleep
)
SELECT operator_id, scan_no, since AS polled_at, count(entry_name) AS file_count
FROM scans LEFT JOIN polled_files AS listed ON listed.dir_path = scans.dir_path AND listed.polled_at = since
WHERE scan_no > 0
GROUP BY operator_id, scan_no, since
