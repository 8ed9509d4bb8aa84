SELECT feed_id, n, 'This is tuple number ' || n AS message, sqrt(n) AS n_root, n * n AS n_square
FROM (SELECT feed_id, unnest(range(count(DISTINCT record_id))) AS n FROM feed_records GROUP BY feed_id)
