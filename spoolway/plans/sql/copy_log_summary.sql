SELECT copier_id, outcome, count(*) AS copy_count, sum(size)::BIGINT AS total_bytes,
       sum(elapsed_ms)::BIGINT AS total_ms,
       max(elapsed_ms) AS max_ms, 1000 * total_bytes::DOUBLE / nullif(total_ms, 0) AS bytes_per_second
FROM parsed_transfers
GROUP BY copier_id, outcome
