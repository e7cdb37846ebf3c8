WITH r AS (
  SELECT cloud, ip, snapshot_ts, bool_or(answered) AS up FROM host_rounds GROUP BY ALL
),
m AS (
  SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(up) OVER w AS prev_up
  FROM r WINDOW w AS (PARTITION BY cloud, ip ORDER BY snapshot_ts)
),
s AS (
  SELECT *, sum(CASE WHEN prev_up = false AND snapshot_ts - prev_ts = INTERVAL 5 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY cloud, ip ORDER BY snapshot_ts) AS streak
  FROM m WHERE NOT up
)
SELECT cloud, ip, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, count(*)::BIGINT AS rounds
FROM s GROUP BY cloud, ip, streak
