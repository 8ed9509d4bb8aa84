SELECT * FROM files_by_time
