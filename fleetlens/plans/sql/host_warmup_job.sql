WITH hosts AS (SELECT cloud, snapshot_ts, ip, bool_or(answered) AS up FROM host_rounds GROUP BY ALL),
procs AS (
  SELECT cloud, snapshot_ts, ip, bool_or(starts_with(trim(cmd), 'condor_starter')) AS pilot,
         bool_or(starts_with(trim(cmd), 'basf2') OR contains(cmd, 'athena.py')) AS payload
  FROM proc_snapshots GROUP BY ALL
),
firsts AS (
  SELECT cloud, ip, min(snapshot_ts) AS first_listed, min(snapshot_ts) FILTER (WHERE up) AS first_answer,
         min(snapshot_ts) FILTER (WHERE up AND pilot) AS first_pilot,
         min(snapshot_ts) FILTER (WHERE up AND payload) AS first_payload
  FROM hosts LEFT JOIN procs USING (cloud, snapshot_ts, ip) GROUP BY cloud, ip
)
SELECT *, (epoch(first_payload) - epoch(first_listed))::BIGINT AS payload_wait_s
FROM firsts WHERE first_listed > (SELECT min(snapshot_ts) FROM host_rounds)
