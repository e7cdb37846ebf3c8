-- with: _inventory_base
, images AS (
  SELECT cloud, snapshot_ts, vm_id, min(image) AS image FROM vm_listings WHERE source = 'scheduler' GROUP BY ALL
),
up AS (SELECT DISTINCT cloud, snapshot_ts, ip FROM host_rounds WHERE answered),
procs AS (
  SELECT cloud, snapshot_ts, ip, bool_or(starts_with(trim(cmd), 'condor_starter')) AS pilot,
         bool_or(starts_with(trim(cmd), 'basf2') OR contains(cmd, 'athena.py')) AS payload
  FROM proc_snapshots GROUP BY ALL
)
SELECT m.cloud, i.image, m.snapshot_ts::DATE AS day, count(*) AS listings, count(DISTINCT m.vm_id) AS vms,
       count(u.ip) AS answered, count(*) FILTER (WHERE u.ip IS NOT NULL AND p.pilot) AS with_pilot,
       count(*) FILTER (WHERE u.ip IS NOT NULL AND p.payload) AS with_payload,
       count(*) FILTER (WHERE u.ip IS NOT NULL AND p.payload) / count(*) AS payload_share
FROM managed m JOIN images i USING (cloud, snapshot_ts, vm_id)
LEFT JOIN up u ON u.cloud = m.cloud AND u.snapshot_ts = m.snapshot_ts AND u.ip = m.ip
LEFT JOIN procs p ON p.cloud = m.cloud AND p.snapshot_ts = m.snapshot_ts AND p.ip = m.ip
GROUP BY ALL
