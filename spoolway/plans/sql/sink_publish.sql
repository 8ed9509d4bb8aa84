WITH files AS (
    SELECT sink_id, replace(path, '%FILENUM', '0') AS target_path, sum(strlen(line))::BIGINT AS file_size,
           md5(string_agg(line, '' ORDER BY seq)) AS content_md5, max(seq) AS last_seq
    FROM sink_rows JOIN resolved_operators ON operator_id = sink_id
    WHERE op_kind = 'sink' AND path_param <> ''
    GROUP BY sink_id, target_path
), possible AS (
    SELECT * FROM files
    ANTI JOIN remote_files ON if(is_dir, file_path = target_path, prefix(target_path, file_path || '/'))
), first_there AS (
    SELECT own.target_path
    FROM possible own JOIN possible other ON prefix(other.target_path || '/', own.target_path || '/')
    GROUP BY own.target_path
    HAVING arg_min(other.target_path, other.last_seq) = own.target_path
), topmost AS (
    SELECT * FROM first_there own ANTI JOIN first_there above ON prefix(own.target_path, above.target_path || '/')
)
SELECT * EXCLUDE (last_seq), target_path IN (SELECT file_path FROM remote_files) AS replaced,
       last_seq = max(last_seq) OVER (PARTITION BY target_path) AS is_final
FROM possible SEMI JOIN topmost USING (target_path)
