SELECT '/edge/data/fetched' || file_path AS target_path, file_path AS source_path, count(*) AS copy_count,
       max(polled_at) AS last_polled_at, size AS file_size, md5(file_bytes) AS content_md5
FROM scanned_files JOIN stored_entries USING (file_path)
WHERE by_pair AND store = 'remote' AND size IS NOT NULL
GROUP BY ALL
