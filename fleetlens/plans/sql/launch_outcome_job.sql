WITH starts AS (
  SELECT DISTINCT launch_id, launched_ts, hostname FROM launches
),
spans AS (
  SELECT s.launch_id, s.launched_ts, s.hostname,
         (SELECT min(n.launched_ts) FROM starts n WHERE n.hostname = s.hostname AND n.launched_ts > s.launched_ts) AS until,
         NOT EXISTS (SELECT 1 FROM starts n WHERE n.hostname = s.hostname AND n.launched_ts = s.launched_ts
                     AND n.launch_id > s.launch_id) AS owns
  FROM starts s
),
seen AS (
  SELECT s.launch_id, w.snapshot_ts, w.state, w.shutdown_ts
  FROM spans s JOIN workspaces w ON w.hostname = s.hostname AND w.snapshot_ts >= s.launched_ts
                                AND (s.until IS NULL OR w.snapshot_ts < s.until) AND s.owns
),
facts AS (
  SELECT launch_id, min(snapshot_ts) AS first_seen, min(snapshot_ts) FILTER (WHERE state = 'Running') AS first_running,
         max(snapshot_ts) AS last_seen
  FROM seen GROUP BY launch_id
)
SELECT s.launch_id, s.hostname, s.launched_ts, f.first_seen, f.first_running, f.last_seen,
       ((epoch_us(f.first_running) - epoch_us(s.launched_ts)) // 1000000)::BIGINT AS run_wait_s,
       (SELECT max(shutdown_ts) FROM seen e WHERE e.launch_id = s.launch_id AND e.snapshot_ts = f.last_seen) AS planned_shutdown,
       CASE WHEN s.hostname IS NULL THEN 'failed' WHEN first_seen IS NULL THEN 'never_seen'
            WHEN first_running IS NULL THEN 'never_ran'
            WHEN last_seen = (SELECT max(snapshot_ts) FROM workspaces) THEN 'present' ELSE 'gone' END AS outcome
FROM starts s LEFT JOIN facts f USING (launch_id)
