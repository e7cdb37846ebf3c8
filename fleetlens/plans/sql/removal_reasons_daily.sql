-- with: _inventory_base
SELECT cloud, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, reason, count(DISTINCT vm_id)::BIGINT AS vms,
       count(*)::BIGINT AS vm_rounds
FROM (
  SELECT DISTINCT * FROM (
    SELECT p.cloud, p.snapshot_ts, p.vm_id, 'inactive' AS reason FROM vm_listings p
    JOIN sched s USING (cloud, snapshot_ts, vm_id)
    WHERE p.source = 'provider' AND NOT contains(p.cloud, 'amazon') AND p.status IS NOT NULL
      AND p.status <> 'ACTIVE'
    UNION ALL
    SELECT cloud, snapshot_ts, vm_id, 'addressless' FROM managed WHERE ip IS NULL
    UNION ALL
    SELECT m.cloud, m.snapshot_ts, m.vm_id, 'unreachable' FROM managed m
    JOIN (SELECT cloud, snapshot_ts, ip FROM host_rounds GROUP BY ALL HAVING NOT bool_or(answered)) h
      USING (cloud, snapshot_ts, ip)
  )
) GROUP BY ALL
