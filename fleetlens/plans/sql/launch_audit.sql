WITH d AS (
  SELECT scope, scope_key, nullif(cloud, '') AS cloud, nullif(image_url, '') AS image_url, cpus, ram_mb, nullif(boot_device, '') AS boot_device,
         nullif(ssh_user, '') AS ssh_user, nullif(key_path, '') AS key_path, nullif(https_proxy, '') AS https_proxy
  FROM launch_defaults),
homed AS (
  SELECT DISTINCT r.* REPLACE (coalesce(nullif(r.cloud, ''), u.cloud, s.cloud) AS cloud, nullif(r.image_name, '') AS image_name)
  FROM launch_requests r LEFT JOIN d u ON u.scope = 'user' AND u.scope_key = r.owner LEFT JOIN d s ON s.scope = 'system'),
settled AS (
  SELECT r.request_id, r.requested_ts, r.owner, r.cloud, r.image_name,
         CASE WHEN r.image_name IS NULL THEN coalesce(nullif(r.image_url, ''), u.image_url, c.image_url, s.image_url)
              ELSE coalesce(i.url2, i.url1) END AS url,
         coalesce(r.cpus, u.cpus, c.cpus, s.cpus, 1) AS cpus, coalesce(r.ram_mb, u.ram_mb, c.ram_mb, s.ram_mb, 1024) AS ram_mb,
         coalesce(nullif(r.boot_device, ''), u.boot_device, c.boot_device, s.boot_device) AS device,
         coalesce(nullif(r.ssh_user, ''), u.ssh_user, c.ssh_user, s.ssh_user, 'root') AS ssh_user,
         coalesce(nullif(r.key_path, ''), u.key_path, c.key_path, s.key_path) AS keys,
         coalesce(nullif(r.https_proxy, ''), u.https_proxy, c.https_proxy, s.https_proxy) AS https_proxy
  FROM homed r LEFT JOIN d u ON u.scope = 'user' AND u.scope_key = r.owner LEFT JOIN d s ON s.scope = 'system'
  LEFT JOIN d c ON c.scope = 'cloud' AND lower(c.scope_key) = lower(r.cloud) LEFT JOIN images i USING (image_name)),
judged AS (
  SELECT q.*, k.hypervisor, k.cloud IS NOT NULL AS known_cloud,
         coalesce(p.local_ttl_s, 0) - (floor(epoch(q.requested_ts)) - floor(epoch(p.snapshot_ts)))::BIGINT AS left_s
  FROM settled q
  ASOF LEFT JOIN (SELECT DISTINCT lower(cloud) AS cloud, snapshot_ts, hypervisor FROM cloud_status) k
    ON k.cloud = lower(q.cloud) AND k.snapshot_ts <= q.requested_ts
  ASOF LEFT JOIN credentials p ON p.owner = q.owner AND p.snapshot_ts <= q.requested_ts)
SELECT request_id, requested_ts, owner, cloud, image_name,
       CASE WHEN contains(url, '__hypervisor__') AND hypervisor IS NOT NULL
            THEN regexp_replace(url, '[^/]+/([^/]+)$', hypervisor || '/\1') ELSE url END AS image_url,
       cpus, ram_mb, ssh_user, hypervisor, coalesce(device, CASE hypervisor WHEN 'kvm' THEN 'hda' ELSE 'sda' END) AS boot_device,
       CASE coalesce(device, CASE hypervisor WHEN 'kvm' THEN 'hda' ELSE 'sda' END)
         WHEN 'sda1' THEN 'sda2' WHEN 'hda' THEN 'hdb' ELSE 'sdb' END AS blank_device,
       coalesce(keys, CASE ssh_user WHEN 'root' THEN '/root' ELSE '/home/' || ssh_user END || '/.ssh/authorized_keys') AS key_path,
       https_proxy, left_s AS credential_left_s,
       CASE WHEN image_name IS NOT NULL AND url IS NULL THEN 'unknown_image' WHEN cloud IS NULL OR url IS NULL THEN 'missing_input'
            WHEN NOT known_cloud THEN 'unknown_cloud'
            WHEN url LIKE 'https://%' AND https_proxy IS NULL AND coalesce(left_s, 0) <= 300 THEN 'needs_credential' END AS error
FROM judged
