-- Each poll, with the time of its directory's next one.
SELECT dir_path, polled_at, lead(polled_at) OVER (PARTITION BY dir_path ORDER BY polled_at) AS next_poll
FROM dir_listings
GROUP BY dir_path, polled_at
