SELECT * EXCLUDE (file_size) FROM protected_uploads
