SELECT sink_id, row_number() OVER (PARTITION BY sink_id ORDER BY min(seq)) - 1 AS file_num,
       folder || '/output' || file_num || '.txt' AS file_name, min(seq) AS first_seq, count(*) AS row_count,
       sum(strlen(line))::BIGINT AS file_size, md5(string_agg(line, '' ORDER BY seq)) AS content_md5
FROM (SELECT *, strftime(ts, '%Y/%m/%d/%H') AS folder, n - row_number() OVER (PARTITION BY sink_id,
             folder ORDER BY seq) AS run
      FROM sink_rows)
GROUP BY sink_id, folder, run
