-- The first possible upload at or below a name decides whether that name becomes a file or a folder.
WITH uploads AS (
    SELECT * FROM planned_copies WHERE is_upload
), files AS (
    SELECT own.target_path
    FROM uploads own JOIN uploads other ON prefix(other.target_path || '/', own.target_path || '/')
    WHERE own.ok AND other.ok
    GROUP BY own.target_path
    HAVING arg_min(other.target_path, other.request_id) = own.target_path
), topmost AS (
    SELECT * FROM files own ANTI JOIN files above ON prefix(own.target_path, above.target_path || '/')
), judged AS (
    SELECT * REPLACE (ok AND target_path IN (FROM topmost) AS ok) FROM uploads
)
SELECT request_id, source_path, target_path, ok, if(ok, size, NULL) AS file_size,
       file_size || ' bytes successfully copied from ' || source_path
           || ' to dfs://nn1.example:8020' || target_path || ' .' AS message
FROM judged
