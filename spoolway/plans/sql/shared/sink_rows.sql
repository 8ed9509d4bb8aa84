-- Each data row once, numbered from 0 within its sink, with the line that it writes.
SELECT *, coalesce(line_text, '') || chr(10) AS line, row_number() OVER (PARTITION BY sink_id ORDER BY seq) - 1 AS n
FROM (SELECT DISTINCT * FROM sink_tuples WHERE NOT is_marker)
