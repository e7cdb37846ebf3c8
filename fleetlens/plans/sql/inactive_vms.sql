-- Provider rows with a set status other than ACTIVE, one per VM and round (first by name).
SELECT cloud, snapshot_ts, vm_id, pv.name AS name, pv.status AS status
FROM (SELECT cloud, snapshot_ts, vm_id, min(struct_pack(name := name, status := status)) AS pv
      FROM vm_listings WHERE source = 'provider' AND status IS NOT NULL AND status <> 'ACTIVE'
      GROUP BY cloud, snapshot_ts, vm_id)
