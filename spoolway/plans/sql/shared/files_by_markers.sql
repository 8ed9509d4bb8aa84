WITH marked AS (
    SELECT *, coalesce(line_text, '') || chr(10) AS line, sum(is_marker::INT) OVER in_order AS markers_before,
           first(is_marker) OVER in_order AS marker_leads, sum(is_marker::INT) OVER (PARTITION BY sink_id) AS markers
    FROM (SELECT DISTINCT * FROM sink_tuples)
    WINDOW in_order AS (PARTITION BY sink_id ORDER BY seq)
)
SELECT sink_id, row_number() OVER (PARTITION BY sink_id ORDER BY markers_before) - 1 + marker_leads::INT AS file_num,
       'output' || file_num || '.txt' AS file_name, min(seq) AS first_seq, count(*) AS row_count,
       sum(strlen(line))::BIGINT AS file_size, md5(string_agg(line, '' ORDER BY seq)) AS content_md5,
       if(markers_before < markers, 'marker', 'end') AS closed_by
FROM marked
WHERE NOT is_marker
GROUP BY sink_id, markers_before, markers, marker_leads
