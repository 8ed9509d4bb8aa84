SELECT file_path, byte_offset // 4096 AS block_no, byte_offset,
       file_bytes[byte_offset + 1:byte_offset + 4096] AS block_bytes
FROM stored_entries, unnest(range(0, size, 4096)) AS starts(byte_offset)
WHERE store = 'remote'
