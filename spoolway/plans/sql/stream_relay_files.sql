SELECT reader_id, row_number() OVER (PARTITION BY reader_id ORDER BY request_id) - 1 AS file_num, request_id,
       file_path AS source_path, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS file_size,
       md5(string_agg(line_text || chr(10), '' ORDER BY line_no)) AS content_md5
FROM resolved_reads JOIN remote_lines USING (file_path)
GROUP BY reader_id, request_id, file_path
