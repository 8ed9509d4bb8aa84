SELECT * FROM protected_uploads
