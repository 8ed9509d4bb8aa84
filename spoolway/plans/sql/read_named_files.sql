SELECT reader_id, row_number() OVER (PARTITION BY reader_id ORDER BY request_id, line_no NULLS LAST) AS out_no,
       request_id, file_path, line_no IS NULL AS is_marker, line_text
FROM (SELECT * FROM resolved_reads JOIN remote_lines USING (file_path)
      UNION ALL BY NAME
      SELECT * FROM resolved_reads WHERE reason IS NULL)
