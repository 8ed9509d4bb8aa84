SELECT * FROM files_by_markers
