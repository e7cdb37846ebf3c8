-- with: _audit_base
, shortfall AS (
  SELECT i.cloud, i.snapshot_ts, sum(i.payloads)::BIGINT AS running_on_flagged
  FROM idle i JOIN new_hosts n USING (cloud, snapshot_ts, ip)
  WHERE len(i.idle_slots) > 0 GROUP BY i.cloud, i.snapshot_ts
),
depth AS (
  SELECT snapshot_ts, count(*) FILTER (WHERE status = 'I' AND run_seconds % 60 = 0) AS idle_jobs
  FROM (SELECT DISTINCT snapshot_ts, job_id, status, run_seconds FROM queue_jobs) GROUP BY snapshot_ts
),
cs AS (
  SELECT DISTINCT cloud, snapshot_ts, current_vms, max_vms, target_vms, increment, sleep_min
  FROM cloud_status WHERE enabled
),
decided AS (
  SELECT cs.*, least(target_vms - max_vms, increment) AS step,
         CASE WHEN coalesce(s.running_on_flagged, 0) >= 10 THEN 'wait_payload'
              WHEN current_vms <> max_vms THEN 'wait_boot'
              WHEN coalesce(d.idle_jobs, 0) <= 150 THEN 'wait_queue'
              ELSE 'set_limit' END AS decision
  FROM cs LEFT JOIN shortfall s USING (cloud, snapshot_ts) LEFT JOIN depth d USING (snapshot_ts)
)
SELECT cloud, snapshot_ts, decision,
       CASE WHEN decision = 'set_limit' THEN max_vms + step END::BIGINT AS new_limit,
       CASE WHEN decision = 'set_limit' THEN max_vms + step = target_vms END AS done,
       CASE WHEN decision IN ('wait_payload', 'wait_boot') THEN sleep_min
            WHEN decision = 'wait_queue' THEN 1
            WHEN max_vms + step <> target_vms THEN step END::BIGINT AS wait_min
FROM decided
