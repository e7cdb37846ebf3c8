WITH q AS (SELECT DISTINCT snapshot_ts, job_id, status, submit_dir FROM queue_jobs),
t AS (SELECT max(snapshot_ts) AS t FROM q)
SELECT j.job_id,
       CASE WHEN n.status IS NULL THEN 'not_found' WHEN n.status = 'I' THEN 'waiting'
            WHEN n.status = 'R' THEN 'running' WHEN n.status = 'C' THEN 'ready'
            ELSE 'not_completed' END AS readiness,
       CASE WHEN n.status = 'C' THEN n.submit_dir END AS submit_dir
FROM (SELECT DISTINCT job_id FROM q) j
LEFT JOIN (SELECT q.* FROM q, t WHERE q.snapshot_ts = t.t) n USING (job_id)
