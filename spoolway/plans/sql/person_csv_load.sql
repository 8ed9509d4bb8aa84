SELECT file_path, line_no, ok, id, fname, lname, age, gender, score, total, NULL::VARCHAR AS bad_line
FROM person_lines
WHERE store = 'local' AND ok
UNION ALL BY NAME
SELECT file_path, line_no, ok, line_text AS bad_line FROM person_lines WHERE store = 'local' AND NOT ok
