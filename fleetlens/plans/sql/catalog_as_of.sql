SELECT r.cloud, r.snapshot_ts, c.snapshot_ts AS catalog_ts, c.host, coalesce(c.port, 8443) AS port,
       c.hypervisor, c.available
FROM (SELECT DISTINCT cloud, snapshot_ts FROM host_rounds) r
ASOF LEFT JOIN (SELECT DISTINCT cloud, snapshot_ts, host, port, hypervisor, available FROM cloud_status) c
  ON r.cloud = c.cloud AND r.snapshot_ts >= c.snapshot_ts
