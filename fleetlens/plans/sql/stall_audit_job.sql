-- with: _fleet_base
SELECT a.* FROM idle_ages a
JOIN hosts h USING (cloud, snapshot_ts, ip)
WHERE h.reachable
