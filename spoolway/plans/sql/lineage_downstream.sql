WITH RECURSIVE links AS (
    SELECT DISTINCT writer.job_id AS feeder, reader.job_id AS fed
    FROM resolved_operators AS writer JOIN resolved_operators AS reader USING (path)
    WHERE writer.op_kind = 'sink' AND reader.op_kind = 'source' AND NOT writer.has_input AND NOT reader.has_input
), reached(job_id, downstream_job_id, hops) USING KEY (job_id, downstream_job_id) AS (
    SELECT feeder, fed, 1 FROM links
    UNION ALL
    SELECT DISTINCT step.job_id, fed, step.hops + 1
    FROM reached AS step JOIN links ON feeder = step.downstream_job_id
    ANTI JOIN recurring.reached AS known ON known.job_id = step.job_id AND known.downstream_job_id = fed
)
SELECT * FROM reached WHERE job_id <> downstream_job_id
