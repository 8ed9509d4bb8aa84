-- Each step of the recursion finds the line that closes one more file of every directory.
WITH RECURSIVE sized AS MATERIALIZED (
    SELECT dir_path, line_text,
           sum(strlen(line_text) + 1) OVER (PARTITION BY dir_path ORDER BY pair, line_no)::BIGINT AS through
    FROM scanned_files JOIN remote_lines USING (file_path)
    WHERE text_by_pair
), starts(dir_path, file_num, start) AS (
    SELECT DISTINCT dir_path, 0::BIGINT, 0::BIGINT FROM sized
    UNION ALL
    SELECT dir_path, file_num + 1, min(through)
    FROM starts JOIN sized USING (dir_path)
    WHERE through > start AND 16384 - (through - start) < strlen(line_text)
    GROUP BY dir_path, file_num
)
SELECT s.dir_path, file_num, 'output' || file_num || '.txt' AS file_name, count(*) AS line_count,
       max(through - start) AS file_size, md5(string_agg(line_text || chr(10), '' ORDER BY through)) AS content_md5
FROM sized AS s ASOF JOIN starts ON s.dir_path = starts.dir_path AND through > start
GROUP BY s.dir_path, file_num
