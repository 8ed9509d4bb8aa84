-- Each step of the recursion finds the string that closes one more file of every input file.
WITH RECURSIVE sized AS MATERIALIZED (
    SELECT file_path, regexp_replace(line_text[2:-2], '\\(.)', '\1', 'g') AS string,
           sum(strlen(string) + 1) OVER (PARTITION BY file_path ORDER BY line_no)::BIGINT AS through
    FROM stored_lines
    WHERE store = 'local' AND suffix(file_path, '.lst') AND regexp_full_match(line_text, '"(?:[^"\\]|\\["\\])*"')
), starts(file_path, file_num, start) AS (
    SELECT DISTINCT file_path, 0::BIGINT, 0::BIGINT FROM sized
    UNION ALL
    SELECT file_path, file_num + 1, min(through)
    FROM starts JOIN sized USING (file_path)
    WHERE through > start AND 100 - (through - start) < strlen(string)
    GROUP BY file_path, file_num
)
SELECT s.file_path AS source_path, file_num, 'pattern0' || file_num || '.txt' AS file_name, count(*) AS line_count,
       max(through - start) AS file_size, md5(string_agg(string || chr(10), '' ORDER BY through)) AS content_md5
FROM sized AS s ASOF JOIN starts ON s.file_path = starts.file_path AND through > start
GROUP BY s.file_path, file_num
