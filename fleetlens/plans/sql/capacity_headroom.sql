SELECT c.cloud, c.snapshot_ts, coalesce(l.listed, 0)::BIGINT AS listed,
       (c.max_vms - coalesce(l.listed, 0))::BIGINT AS headroom, (c.max_vms - c.current_vms)::BIGINT AS boot_gap
FROM (SELECT DISTINCT cloud, snapshot_ts, max_vms, current_vms FROM cloud_status) c
LEFT JOIN (SELECT cloud, snapshot_ts, count(DISTINCT ip) AS listed FROM host_rounds GROUP BY ALL) l
  USING (cloud, snapshot_ts)
