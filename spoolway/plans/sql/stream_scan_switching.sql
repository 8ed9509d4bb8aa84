SELECT scanner_id, row_number() OVER (PARTITION BY scanner_id ORDER BY mark) AS emit_no, control_id, file_path, mtime_ms
FROM (SELECT *, {'mtime': mtime_ms, 'path': file_path} AS mark
      FROM span_files
      QUALIFY mark > greatest({'mtime': 0, 'path': ''}, max(mark) OVER (
          PARTITION BY scanner_id ORDER BY sent_at, control_id, polled_at, mark
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
