-- Within a run of one name, a row's number in the sink and its number among that name's rows rise together.
WITH named AS (
    SELECT *, row_number() OVER (PARTITION BY sink_id ORDER BY seq)
            - row_number() OVER (PARTITION BY sink_id, raw_name ORDER BY seq) AS run
    FROM sink_rows
    WHERE raw_name <> ''
)
SELECT sink_id, row_number() OVER in_order - 1 AS run_no,
       replace(replace(raw_name, '%TIME', strftime(arg_min(ts, seq), '%Y%m%d_%H%M%S')),
               '%FILENUM', (sum(contains(raw_name, '%')::INT) OVER in_order - 1)::VARCHAR) AS file_name,
       min(seq) AS first_seq, count(*) AS row_count, sum(strlen(line))::BIGINT AS file_size,
       md5(string_agg(line, '' ORDER BY seq)) AS content_md5
FROM named
GROUP BY sink_id, raw_name, run
WINDOW in_order AS (PARTITION BY sink_id ORDER BY min(seq))
