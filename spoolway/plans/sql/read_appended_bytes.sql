SELECT file_path, polled_at, byte_offset, file_bytes[byte_offset + 1:stop] AS new_bytes
FROM (SELECT file_path, polled_at, file_bytes, least(listed.byte_length, size) AS stop,
             greatest(0, max(stop) OVER (PARTITION BY file_path ORDER BY polled_at
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS byte_offset
      FROM polled_files AS listed JOIN stored_entries USING (file_path)
      WHERE store = 'remote' AND size IS NOT NULL)
WHERE stop > byte_offset
