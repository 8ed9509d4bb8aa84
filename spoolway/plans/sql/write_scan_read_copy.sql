SELECT feed_id, file_num, 'out/output-' || file_num || '.txt' AS file_name, row_count,
       len(regexp_extract_all(content, '\r\n|\r|\n')) AS lines_read, strlen(content) AS file_size,
           md5(content) AS content_md5
FROM (SELECT feed_id, n // 10 AS file_num, count(*) AS row_count,
             string_agg(concat(message, chr(10)), '' ORDER BY n) AS content
      FROM (SELECT DISTINCT feed_id, message, dense_rank() OVER (PARTITION BY feed_id ORDER BY record_id) - 1 AS n
            FROM feed_records)
      GROUP BY feed_id, file_num)
