SELECT dir_path, row_number() OVER (PARTITION BY dir_path ORDER BY polled_at, pair, line_no) AS out_no,
       polled_at, file_path, line_text
FROM scanned_files JOIN remote_lines USING (file_path)
WHERE text_by_time
