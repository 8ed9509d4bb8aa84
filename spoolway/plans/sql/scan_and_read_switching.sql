SELECT scanner_id, control_id, polled_at, entry_name, line_no, line_text
FROM (SELECT * FROM span_files WHERE is_text
      QUALIFY mtime_ms > greatest(0, max(mtime_ms) OVER (
          PARTITION BY control_id ORDER BY polled_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
JOIN remote_lines USING (file_path)
