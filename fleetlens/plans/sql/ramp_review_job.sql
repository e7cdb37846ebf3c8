-- source warmups: @host_warmup_job
WITH status AS (SELECT DISTINCT cloud, snapshot_ts, current_vms, max_vms FROM cloud_status),
raises AS (
  SELECT cloud, snapshot_ts AS raised_ts, old_limit, max_vms AS new_limit,
         lead(snapshot_ts) OVER (PARTITION BY cloud ORDER BY snapshot_ts) AS until
  FROM (SELECT *, lag(max_vms) OVER (PARTITION BY cloud ORDER BY snapshot_ts) AS old_limit FROM status)
  WHERE max_vms > old_limit
),
boots AS (
  SELECT r.cloud, r.raised_ts, min(s.snapshot_ts) AS booted_ts
  FROM raises r JOIN status s ON s.cloud = r.cloud AND s.snapshot_ts >= r.raised_ts
    AND (r.until IS NULL OR s.snapshot_ts < r.until) AND s.current_vms >= r.new_limit
  GROUP BY ALL
),
taken AS (
  SELECT r.cloud, r.raised_ts, count(*) AS new_hosts, count(h.first_payload) AS with_payload,
         max(h.payload_wait_s) AS max_payload_wait_s
  FROM raises r JOIN (SELECT * FROM warmups) AS h ON h.cloud = r.cloud AND h.first_listed >= r.raised_ts
    AND (r.until IS NULL OR h.first_listed < r.until)
  GROUP BY ALL
)
SELECT r.cloud, r.raised_ts, r.old_limit, r.new_limit, b.booted_ts,
       (epoch(b.booted_ts) - epoch(r.raised_ts))::BIGINT AS boot_wait_s, coalesce(t.new_hosts, 0) AS new_hosts,
       coalesce(t.with_payload, 0) AS with_payload, t.max_payload_wait_s
FROM raises r LEFT JOIN boots b USING (cloud, raised_ts) LEFT JOIN taken t USING (cloud, raised_ts)
