SELECT cloud, source, vm_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT snapshot_ts)::BIGINT AS listings
FROM vm_listings GROUP BY cloud, source, vm_id
