SELECT copier_id, date_trunc('hour', finished_at) AS hour_start, count(size) AS copied_files,
       coalesce(sum(size), 0)::BIGINT AS copied_bytes, count(*) FILTER (outcome = 'error') AS error_count
FROM parsed_transfers
GROUP BY copier_id, hour_start
