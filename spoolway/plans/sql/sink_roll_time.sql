SELECT sink_id, file_num, opened_at, 'output' || file_num || strftime(opened_at, '_%Y%m%d_%H%M%S.txt') AS file_name,
       first_seq, row_count, file_size, content_md5
FROM files_by_time
