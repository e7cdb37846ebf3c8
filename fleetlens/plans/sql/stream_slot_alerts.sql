-- source host_rounds: SELECT * FROM host_rounds WHERE epoch_us(collected_ts) - epoch_us(snapshot_ts) <= 600000000
WITH hosts AS (
  SELECT cloud, snapshot_ts, ip, bool_or(answered) AS reachable FROM host_rounds GROUP BY ALL
), fresh AS (
  SELECT h.* FROM hosts h
  WHERE NOT EXISTS (SELECT 1 FROM accepted_hosts a WHERE a.cloud = h.cloud AND a.ip = h.ip)
), procs AS (
  SELECT DISTINCT cloud, snapshot_ts, ip, pid, trim(cmd) AS c FROM proc_snapshots
), counts AS (
  SELECT cloud, snapshot_ts, ip,
         count(*) FILTER (WHERE starts_with(c, 'bash basf2exec.sh')) AS payloads,
         count(*) FILTER (WHERE starts_with(c, 'condor_starter')) AS pilots
  FROM procs GROUP BY ALL
)
SELECT f.cloud, f.snapshot_ts, f.ip,
       CASE WHEN NOT f.reachable THEN 'unreachable' ELSE 'underfilled' END AS alert,
       CASE WHEN f.reachable THEN coalesce(c.payloads, 0) END::BIGINT AS payloads,
       CASE WHEN f.reachable THEN coalesce(c.pilots, 0) END::BIGINT AS pilots
FROM fresh f LEFT JOIN counts c USING (cloud, snapshot_ts, ip)
WHERE NOT f.reachable OR coalesce(c.payloads, 0) < coalesce(c.pilots, 0) OR coalesce(c.payloads, 0) = 0
