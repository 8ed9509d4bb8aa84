SELECT top.file_path AS dir_path, count(*) FILTER (NOT entry.is_dir) AS file_count,
       count(*) FILTER (entry.is_dir) AS dir_count,
       sum(if(entry.is_dir, 0, entry.byte_length))::BIGINT AS total_bytes,
       sum(if(entry.is_dir, 0, entry.byte_length * entry.replicas))::BIGINT AS space_consumed
FROM remote_files AS top JOIN remote_files AS entry ON prefix(entry.file_path || '/', rtrim(top.file_path, '/') || '/')
WHERE top.is_dir
GROUP BY top.file_path
