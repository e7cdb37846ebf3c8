SELECT owner, snapshot_ts,
       coalesce(local_ttl_s, 0) < 300 AS needs_logon,
       coalesce(local_ttl_s, 0) < 10800 AS renew_local,
       coalesce(stored_ttl_s, 0) < 604800 AS renew_stored,
       snapshot_ts < not_before AS not_yet_valid,
       snapshot_ts >= not_after - INTERVAL 28 DAY AS expiring
FROM (SELECT DISTINCT * FROM credentials)
