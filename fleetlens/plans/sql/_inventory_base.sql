-- Shared definitions of the inventory checks.
sched AS (
  SELECT cloud, snapshot_ts, vm_id, min(pos) AS pos, arg_min(hostname, (pos, hostname)) AS hostname
  FROM vm_listings WHERE source = 'scheduler' GROUP BY cloud, snapshot_ts, vm_id
),
prov AS (
  SELECT cloud, snapshot_ts, vm_id,
         min(struct_pack(name := name, status := status, networks := networks)) AS pv
  FROM vm_listings WHERE source = 'provider' GROUP BY cloud, snapshot_ts, vm_id
),
managed AS (
  SELECT s.cloud, s.snapshot_ts, s.vm_id, s.pos,
         nullif(regexp_extract(p.pv.networks, '=([^,; ]+)', 1), '') AS ip
  FROM sched s JOIN prov p USING (cloud, snapshot_ts, vm_id)
  WHERE NOT contains(s.cloud, 'amazon')
  UNION ALL
  SELECT cloud, snapshot_ts, vm_id, pos,
         nullif(regexp_replace(regexp_extract(hostname, 'ec2-(\d+)-(\d+)-(\d+)-(\d+)', 0),
                               '^ec2-(\d+)-(\d+)-(\d+)-(\d+)$', '\1.\2.\3.\4'), '') AS ip
  FROM sched WHERE contains(cloud, 'amazon')
)
