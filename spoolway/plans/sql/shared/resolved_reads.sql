-- Each read request once, with the reason why it cannot be served, if there is one.
SELECT request_id, reader_id, file_path,
       CASE WHEN file_path IS NULL THEN 'empty_name' WHEN is_dir IS NULL THEN 'missing'
            WHEN is_dir THEN 'is_directory' WHEN file_bytes IS NULL THEN 'unreadable' END AS reason
FROM (SELECT DISTINCT *, if(prefix(file_name, '/'), '', '/user/flow/') || nullif(file_name, '') AS file_path
      FROM read_requests)
LEFT JOIN remote_files USING (file_path)
