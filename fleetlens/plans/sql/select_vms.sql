-- with: _inventory_base
SELECT m.cloud, m.vm_id, m.snapshot_ts, m.pos, m.ip FROM managed m
JOIN (SELECT cloud, max(snapshot_ts) AS snapshot_ts FROM vm_listings GROUP BY cloud) l
  USING (cloud, snapshot_ts)
