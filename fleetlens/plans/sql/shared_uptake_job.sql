WITH fresh AS (
  SELECT cloud, snapshot_ts, ip, bool_or(answered) AS up FROM host_rounds h
  WHERE NOT EXISTS (SELECT 1 FROM accepted_hosts a WHERE a.cloud = h.cloud AND a.ip = h.ip) GROUP BY ALL
),
tagged AS (
  SELECT cloud, snapshot_ts, ip, pid, owner, starts_with(trim(cmd), 'condor_starter') AS pilot,
         CASE WHEN starts_with(trim(cmd), 'bash basf2exec.sh') THEN 'belle' WHEN contains(cmd, 'athena.py') THEN 'atlas' END AS kind
  FROM proc_snapshots
),
hosts AS (
  SELECT f.cloud, f.snapshot_ts, f.ip, f.up, count(DISTINCT pid) FILTER (WHERE pilot) AS pilots,
         count(DISTINCT pid) FILTER (WHERE kind = 'belle') AS belle, count(DISTINCT pid) FILTER (WHERE kind = 'atlas') AS atlas,
         8 - count(DISTINCT owner) FILTER (WHERE kind IS NOT NULL AND regexp_full_match(owner, 'slot0[1-8]')) AS idle
  FROM fresh f LEFT JOIN tagged t ON t.cloud = f.cloud AND t.snapshot_ts = f.snapshot_ts AND t.ip = f.ip GROUP BY ALL
),
flags AS (
  SELECT *, up AND (belle + atlas < pilots OR belle + atlas = 0) AND idle > 0 AS flagged FROM hosts
)
SELECT cloud, snapshot_ts, count(*) AS new_hosts,
       coalesce(sum(belle) FILTER (WHERE up), 0)::BIGINT AS belle_payloads,
       coalesce(sum(atlas) FILTER (WHERE up), 0)::BIGINT AS atlas_payloads,
       count(*) FILTER (WHERE flagged) AS flagged_hosts,
       coalesce(sum(belle + atlas) FILTER (WHERE flagged), 0)::BIGINT AS running_on_flagged,
       coalesce(sum(idle) FILTER (WHERE flagged), 0)::BIGINT AS idle_slot_count,
       coalesce(sum(belle + atlas) FILTER (WHERE flagged), 0) < 10 AS may_grow
FROM flags GROUP BY cloud, snapshot_ts
