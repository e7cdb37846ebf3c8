SELECT snapshot_ts, count(*) FILTER (WHERE status = 'I' AND run_seconds % 60 = 0)::BIGINT AS idle_jobs,
       count(*) FILTER (WHERE status = 'I' AND run_seconds % 60 = 0) > 150 AS enough
FROM (SELECT DISTINCT snapshot_ts, job_id, status, run_seconds FROM queue_jobs) GROUP BY snapshot_ts
