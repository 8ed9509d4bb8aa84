-- Each step of the recursion finds the row that closes one more file of every sink.
WITH RECURSIVE sized AS (
    SELECT *, sum(strlen(line)) OVER (PARTITION BY sink_id ORDER BY seq)::BIGINT AS through FROM sink_rows
), starts(sink_id, file_num, start) AS (
    SELECT DISTINCT sink_id, 0::BIGINT, 0::BIGINT FROM sized
    UNION ALL
    SELECT sink_id, file_num + 1, min(through)
    FROM starts JOIN sized USING (sink_id)
    WHERE through > start AND 16384 - (through - start) < strlen(line) - 1
    GROUP BY sink_id, file_num
)
SELECT s.sink_id, file_num, 'output' || file_num || '.txt' AS file_name, min(seq) AS first_seq, count(*) AS row_count,
       max(through - start) AS file_size, md5(string_agg(line, '' ORDER BY seq)) AS content_md5,
       if(bool_or(16384 - (through - start) < strlen(line) - 1), 'limit', 'end') AS closed_by
FROM sized AS s ASOF JOIN starts ON s.sink_id = starts.sink_id AND through > start
GROUP BY s.sink_id, file_num
