WITH sched AS (
  SELECT cloud, snapshot_ts, vm_id, min(struct_pack(pos, hostname, image)).image AS image
  FROM vm_listings WHERE source = 'scheduler' GROUP BY cloud, snapshot_ts, vm_id),
started AS (
  SELECT hostname, launched_ts, arg_max(split_part(image_url, '/', -1), launch_id) AS image
  FROM launches WHERE hostname IS NOT NULL GROUP BY hostname, launched_ts),
seen AS (
  SELECT w.*, l.snapshot_ts AS listing_ts, s.image AS launch_image
  FROM (SELECT DISTINCT * FROM workspaces) w
  ASOF JOIN cloud_status k ON k.cloud = w.cloud AND k.snapshot_ts <= w.snapshot_ts
  ASOF LEFT JOIN (SELECT DISTINCT cloud, snapshot_ts FROM sched) l ON l.cloud = w.cloud AND l.snapshot_ts <= w.snapshot_ts
  ASOF LEFT JOIN started s ON s.hostname = w.hostname AND s.launched_ts <= w.snapshot_ts
  WHERE k.available)
SELECT v.cloud || '-' || v.vm_id AS key, v.cloud, v.snapshot_ts, v.vm_id, v.hostname,
       CASE WHEN listing_ts IS NOT NULL THEN b.vm_id IS NOT NULL END AS is_batch, state, shutdown_ts,
       CASE WHEN b.vm_id IS NOT NULL THEN b.image ELSE launch_image END AS image
FROM seen v LEFT JOIN sched b ON b.cloud = v.cloud AND b.snapshot_ts = v.listing_ts AND b.vm_id = v.vm_id
