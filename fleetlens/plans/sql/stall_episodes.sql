-- with: _fleet_base
SELECT cloud, ip, pilot_pid, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts,
       count(*)::BIGINT AS rounds, arg_min(idle_s, snapshot_ts) AS first_idle_s,
       arg_max(idle_s, snapshot_ts) AS last_idle_s
FROM (
  SELECT *, epoch_us(snapshot_ts) // 1000000
            - 300 * row_number() OVER (PARTITION BY cloud, ip, pilot_pid ORDER BY snapshot_ts) AS g
  FROM idle_ages
) GROUP BY cloud, ip, pilot_pid, g
