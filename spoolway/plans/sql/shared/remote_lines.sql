SELECT * EXCLUDE (store) FROM stored_lines WHERE store = 'remote'
