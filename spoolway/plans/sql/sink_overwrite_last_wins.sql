SELECT sink_id, file_name, count(*) OVER same_name AS times_written,
       (sum(row_count) OVER same_name - row_count)::BIGINT AS rows_lost, first_seq, row_count, file_size, content_md5
FROM files_by_name
WINDOW same_name AS (PARTITION BY sink_id, file_name)
QUALIFY run_no = max(run_no) OVER same_name
