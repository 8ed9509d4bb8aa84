SELECT * FROM remote_lines WHERE suffix(file_path, '.txt') OR suffix(file_path, '.log')
