SELECT reader_id, file_path, line_no, line_text
FROM newest_checkpoints JOIN remote_lines USING (file_path)
WHERE NOT is_binary AND line_no > lines_done
