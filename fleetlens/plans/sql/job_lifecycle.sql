WITH q AS (SELECT DISTINCT snapshot_ts, job_id, status, run_seconds FROM queue_jobs)
SELECT job_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       min(snapshot_ts) FILTER (WHERE status = 'R') AS first_running,
       min(snapshot_ts) FILTER (WHERE status = 'C') AS completed_ts,
       (epoch_us(min(snapshot_ts) FILTER (WHERE status = 'R')) // 1000000
        - epoch_us(min(snapshot_ts)) // 1000000)::BIGINT AS wait_s,
       max(run_seconds) AS max_run_seconds, arg_max(status, snapshot_ts) AS final_status
FROM q GROUP BY job_id
