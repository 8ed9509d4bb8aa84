WITH deliveries AS (
    SELECT sink_id, count(*) - 1 AS extra, extra * (strlen(concat(any_value(line_text))) + 1) AS extra_bytes,
           row_number() OVER (PARTITION BY sink_id ORDER BY seq)
               - row_number() OVER (PARTITION BY sink_id, count(*) > 1 ORDER BY seq) AS stretch
    FROM sink_tuples
    WHERE NOT is_marker
    GROUP BY sink_id, seq
)
SELECT sink_id, count(*) AS distinct_rows, sum(extra)::BIGINT AS extra_rows, sum(extra_bytes)::BIGINT AS extra_bytes,
       count(DISTINCT stretch) FILTER (extra > 0) AS replay_count, max(stretch_rows) AS longest_replay
FROM (SELECT *, count(*) FILTER (extra > 0) OVER (PARTITION BY sink_id, stretch) AS stretch_rows FROM deliveries)
GROUP BY sink_id
