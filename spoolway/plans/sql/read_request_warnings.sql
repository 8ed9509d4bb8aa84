SELECT * FROM resolved_reads WHERE reason IS NOT NULL
