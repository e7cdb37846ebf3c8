WITH parsed AS (
  SELECT DISTINCT snapshot_ts, cloud, ip, regexp_replace(regexp_replace(line, '^[# \t]+', ''), '[ \t]+$', '') AS setting,
         NOT contains(regexp_extract(line, '^[# \t]*'), '#') AS is_on
  FROM profile_lines
),
states AS (
  SELECT h.snapshot_ts, h.cloud, h.ip, s.setting,
         CASE WHEN bool_or(p.is_on) THEN 'on' WHEN count(p.setting) > 0 THEN 'off' ELSE 'absent' END AS state
  FROM (SELECT DISTINCT snapshot_ts, cloud, ip FROM profile_lines) h
  JOIN (SELECT DISTINCT snapshot_ts, setting FROM parsed WHERE setting != '') s USING (snapshot_ts)
  LEFT JOIN parsed p ON p.snapshot_ts = h.snapshot_ts AND p.cloud = h.cloud AND p.ip = h.ip AND p.setting = s.setting
  GROUP BY ALL
),
shares AS (
  SELECT snapshot_ts, setting, state, count(*) AS n, sum(count(*)) OVER (PARTITION BY snapshot_ts, setting) AS hosts
  FROM states GROUP BY snapshot_ts, setting, state
)
SELECT s.cloud, s.snapshot_ts, s.ip, s.setting, s.state, u.state AS usual_state
FROM states s JOIN shares u ON u.snapshot_ts = s.snapshot_ts AND u.setting = s.setting AND 2 * u.n > u.hosts
WHERE s.state != u.state
