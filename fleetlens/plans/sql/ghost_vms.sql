-- with: _inventory_base
SELECT cloud, snapshot_ts, vm_id, pos, hostname FROM sched
WHERE NOT contains(cloud, 'amazon')
  AND NOT EXISTS (SELECT 1 FROM prov p WHERE p.cloud = sched.cloud AND p.snapshot_ts = sched.snapshot_ts
                  AND p.vm_id = sched.vm_id)
