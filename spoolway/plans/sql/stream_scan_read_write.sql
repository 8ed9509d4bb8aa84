SELECT dir_path, n // 100 AS file_num, 'output' || file_num || '.txt' AS file_name, count(*) AS line_count,
       sum(strlen(line))::BIGINT AS file_size, md5(string_agg(line, '' ORDER BY n)) AS content_md5
FROM (SELECT dir_path, line_text || chr(10) AS line, row_number() OVER (PARTITION BY dir_path ORDER BY pair,
             line_no) - 1 AS n
      FROM scanned_files JOIN remote_lines USING (file_path)
      WHERE text_by_pair)
GROUP BY dir_path, file_num
