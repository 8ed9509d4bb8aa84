SELECT sink_id, (n % 3)::INT AS channel_no, 'file' || channel_no || 'of3.txt' AS file_name, count(*) AS row_count,
       sum(strlen(line))::BIGINT AS file_size, md5(string_agg(line, '' ORDER BY seq)) AS content_md5
FROM sink_rows
GROUP BY sink_id, channel_no
