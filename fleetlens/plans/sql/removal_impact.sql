-- with: _inventory_base
, flagged AS (
  SELECT p.cloud, p.snapshot_ts, p.vm_id, 'inactive' AS reason FROM vm_listings p
  JOIN sched s USING (cloud, snapshot_ts, vm_id)
  WHERE p.source = 'provider' AND NOT contains(p.cloud, 'amazon') AND p.status <> 'ACTIVE'
  UNION ALL
  SELECT cloud, snapshot_ts, vm_id, 'addressless' FROM managed WHERE ip IS NULL
  UNION ALL
  SELECT m.cloud, m.snapshot_ts, m.vm_id, 'unreachable' FROM managed m
  JOIN (SELECT cloud, snapshot_ts, ip FROM host_rounds GROUP BY ALL HAVING NOT bool_or(answered)) h
    USING (cloud, snapshot_ts, ip)
),
vms AS (
  SELECT cloud, snapshot_ts, vm_id, list_sort(list(DISTINCT reason)) AS reasons, any_value(m.ip) AS ip
  FROM flagged LEFT JOIN managed m USING (cloud, snapshot_ts, vm_id) GROUP BY ALL
),
answers AS (SELECT DISTINCT cloud, ip, snapshot_ts AS last_answered FROM host_rounds WHERE answered),
running AS (
  SELECT cloud, ip, snapshot_ts AS last_answered, count(DISTINCT pid) AS payloads FROM proc_snapshots
  WHERE starts_with(trim(cmd), 'basf2') OR contains(cmd, 'athena.py') GROUP BY ALL
)
SELECT v.*, a.last_answered, CASE WHEN a.last_answered IS NOT NULL THEN coalesce(r.payloads, 0) END AS payloads
FROM vms v ASOF LEFT JOIN answers a ON a.cloud = v.cloud AND a.ip = v.ip AND a.last_answered <= v.snapshot_ts
LEFT JOIN running r ON r.cloud = v.cloud AND r.ip = v.ip AND r.last_answered = a.last_answered
