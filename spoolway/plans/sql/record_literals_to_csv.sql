SELECT * EXCLUDE (store, line_text, ok) FROM person_lines WHERE store = 'remote' AND ok
