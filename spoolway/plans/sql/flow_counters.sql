SELECT operator_id, 'scanned' AS counter_name, count(*) FILTER (by_time) AS file_count
FROM resolved_operators LEFT JOIN scanned_files ON dir_path = path
WHERE op_kind = 'scan' AND path_param <> ''
GROUP BY operator_id
UNION ALL
SELECT reader_id, 'opened', count(*) FILTER (reason IS NULL) FROM resolved_reads GROUP BY reader_id
UNION ALL
SELECT sink_id, 'written', (count(DISTINCT seq) FILTER (NOT is_marker) + 99) // 100 FROM sink_tuples GROUP BY sink_id
UNION ALL
SELECT copier_id, 'copied', count(size) FROM parsed_transfers GROUP BY copier_id
