-- Each step of the recursion finds the first file that no longer fits into a directory's latest target.
WITH RECURSIVE small AS MATERIALIZED (
    SELECT *, row_number() OVER in_order AS n, sum(size) OVER in_order::BIGINT AS through
    FROM stored_entries
    WHERE store = 'remote' AND size < 4096
    WINDOW in_order AS (PARTITION BY dir_path ORDER BY mtime_ms, file_path)
), starts(dir_path, target_no, first_n, start) AS (
    SELECT DISTINCT dir_path, 0::BIGINT, 1::BIGINT, 0::BIGINT FROM small
    UNION ALL
    SELECT dir_path, target_no + 1, min(n), min(through - size)
    FROM starts JOIN small USING (dir_path)
    WHERE through - start > 16384
    GROUP BY dir_path, target_no
)
SELECT file_path, small.dir_path, target_no, through - size - start AS byte_offset, size AS file_size,
       md5(unhex(string_agg(hex(file_bytes), '') OVER (
           PARTITION BY small.dir_path, target_no ORDER BY n
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))) AS target_md5
FROM small ASOF JOIN starts ON small.dir_path = starts.dir_path AND n >= first_n
