SELECT sink_id, n // 100 AS file_num, 'output' || file_num || '.txt' AS file_name, min(seq) AS first_seq,
       count(*) AS row_count, sum(strlen(line))::BIGINT AS file_size,
       md5(string_agg(line, '' ORDER BY seq)) AS content_md5, if(row_count = 100, 'limit', 'end') AS closed_by
FROM sink_rows
GROUP BY sink_id, file_num
