SELECT rel_path, remote, mirror
FROM (SELECT file_path[12:] AS rel_path, entry AS remote FROM stored_entries AS entry
      WHERE store = 'remote' AND NOT is_dir AND prefix(file_path, '/user/flow/'))
FULL JOIN (SELECT file_path[14:] AS rel_path, entry AS mirror FROM stored_entries AS entry
           WHERE store = 'local' AND NOT is_dir AND prefix(file_path, '/edge/mirror/')) USING (rel_path)
