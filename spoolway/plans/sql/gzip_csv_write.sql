SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY record_id) AS record_no, message, an_int, a_float
FROM (SELECT DISTINCT ON (record_id) * FROM feed_records)
WHERE message IS NOT NULL AND an_int IS NOT NULL AND isfinite(a_float)
