-- A marker finds the latest file begun before it; that file is open unless its last row has closed it.
WITH found AS (
    SELECT marker.sink_id, marker.seq, file_num, count(line) AS rows_so_far, sum(strlen(line))::BIGINT AS size_so_far,
           coalesce(rows_so_far < row_count OR closed_by = 'end', false) AS is_open
    FROM (SELECT DISTINCT sink_id, seq FROM sink_tuples WHERE is_marker) AS marker
    ASOF LEFT JOIN files_by_bytes AS file ON marker.sink_id = file.sink_id AND marker.seq > first_seq
    LEFT JOIN sink_rows AS r ON r.sink_id = marker.sink_id AND r.seq BETWEEN first_seq AND marker.seq
    GROUP BY marker.sink_id, marker.seq, file_num, row_count, closed_by
)
SELECT sink_id, seq, if(is_open, file_num, coalesce(file_num + 1, 0)) AS closed_files,
       if(is_open, rows_so_far, 0) AS open_rows, if(is_open, size_so_far, 0) AS open_size
FROM found
