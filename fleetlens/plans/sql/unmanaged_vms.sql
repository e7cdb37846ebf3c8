-- with: _inventory_base
SELECT cloud, snapshot_ts, vm_id, pv.name AS name, pv.status AS status FROM prov
WHERE NOT contains(cloud, 'amazon')
  AND NOT EXISTS (SELECT 1 FROM sched s WHERE s.cloud = prov.cloud AND s.snapshot_ts = prov.snapshot_ts
                  AND s.vm_id = prov.vm_id)
