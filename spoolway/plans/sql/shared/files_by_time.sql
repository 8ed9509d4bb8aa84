-- Each step of the recursion finds the row that opens one more file of every sink.
WITH RECURSIVE starts(sink_id, file_num, first_seq, opened_at) AS (
    SELECT sink_id, 0::BIGINT, seq, ts FROM sink_rows WHERE n = 0
    UNION ALL
    SELECT sink_id, file_num + 1, min(seq), arg_min(ts, seq)
    FROM starts JOIN sink_rows USING (sink_id)
    WHERE seq > first_seq AND ts >= opened_at + INTERVAL 1 HOUR
    GROUP BY sink_id, file_num
)
SELECT r.sink_id, file_num, 'output' || file_num || '.txt' AS file_name, first_seq, count(*) AS row_count,
       sum(strlen(line))::BIGINT AS file_size, md5(string_agg(line, '' ORDER BY seq)) AS content_md5, opened_at
FROM sink_rows AS r ASOF JOIN starts ON r.sink_id = starts.sink_id AND seq >= first_seq
GROUP BY r.sink_id, file_num, first_seq, opened_at
