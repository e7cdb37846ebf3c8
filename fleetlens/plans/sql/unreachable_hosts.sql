SELECT cloud, snapshot_ts, ip, min(pos) AS pos FROM host_rounds
GROUP BY cloud, snapshot_ts, ip HAVING NOT bool_or(answered)
