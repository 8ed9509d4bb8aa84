SELECT * FROM read_checkpoints QUALIFY checkpoint_id = max(checkpoint_id) OVER (PARTITION BY reader_id)
