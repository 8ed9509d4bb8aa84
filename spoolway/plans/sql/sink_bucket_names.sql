SELECT sink_id, least(n // 30, 4) AS file_num,
       ['firstFile', 'secondFile', 'thirdFile', 'fourthFile', 'restFile'][file_num + 1] || file_num
           || strftime(arg_min(ts, seq), '_%Y%m%d_%H%M%S.txt') AS file_name,
       count(*) AS row_count, sum(strlen(line))::BIGINT AS file_size,
           md5(string_agg(line, '' ORDER BY seq)) AS content_md5
FROM sink_rows
GROUP BY sink_id, file_num
