SELECT reader_id, file_path, byte_offset, file_bytes[byte_offset + 1:byte_offset + 4096] AS block_bytes
FROM newest_checkpoints JOIN stored_entries USING (file_path),
     unnest(range(least(greatest(bytes_done, 0), size), size, 4096)) AS starts(byte_offset)
WHERE is_binary AND store = 'remote'
