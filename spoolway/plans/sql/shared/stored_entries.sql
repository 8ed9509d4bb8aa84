-- The entries of both stores, each with its folder and base name.
SELECT *, coalesce(nullif(regexp_replace(file_path, '/[^/]*$', ''), ''), '/') AS dir_path,
       regexp_extract(file_path, '[^/]*$') AS base_name,
       if(is_dir, NULL, octet_length(file_bytes)) AS size
FROM (SELECT 'remote' AS store, * FROM remote_files UNION ALL BY NAME SELECT 'local' AS store, * FROM local_files)
