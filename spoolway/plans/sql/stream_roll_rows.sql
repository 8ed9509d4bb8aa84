SELECT * FROM files_by_rows
