-- The files that each poll lists, once each.
SELECT DISTINCT *, rtrim(dir_path, '/') || '/' || entry_name AS file_path,
       {'mtime': mtime_ms, 'name': entry_name} AS pair,
       suffix(entry_name, '.txt') OR suffix(entry_name, '.log') AS is_text
FROM dir_listings
WHERE NOT is_dir
