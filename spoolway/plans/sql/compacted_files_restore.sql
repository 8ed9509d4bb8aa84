SELECT file_path, file_bytes FROM remote_files WHERE NOT is_dir AND octet_length(file_bytes) < 4096
