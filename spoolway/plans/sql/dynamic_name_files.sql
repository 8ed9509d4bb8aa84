SELECT * FROM files_by_name
