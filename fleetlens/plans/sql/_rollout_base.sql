-- Shared definitions of the profile checks: feature line counts per host and capture.
hosts AS (
  SELECT cloud, snapshot_ts, ip, min(pos) AS pos, bool_or(answered) AS answered FROM host_rounds
  WHERE snapshot_ts IN (SELECT snapshot_ts FROM profile_lines)
  GROUP BY cloud, snapshot_ts, ip
),
lines AS (SELECT DISTINCT cloud, snapshot_ts, ip, line_no, line FROM profile_lines),
features(feature, marker) AS (
  VALUES ('mount', '/usr/local/bin/create-mount.sh'), ('use', 'export VO_BELLE_DATA'),
         ('onthefly', 'export VO_BELLE_TAR')
),
counted AS (
  SELECT cloud, snapshot_ts, ip, feature,
         count(*) FILTER (WHERE starts_with(line, marker)) AS on_lines,
         count(*) FILTER (WHERE starts_with(line, '#' || marker)) AS off_lines
  FROM lines CROSS JOIN features GROUP BY ALL
),
status AS (
  SELECT h.cloud, h.snapshot_ts, h.ip, h.pos, h.answered, f.feature, c.on_lines::BIGINT AS on_lines,
         c.off_lines::BIGINT AS off_lines
  FROM hosts h CROSS JOIN features f
  LEFT JOIN counted c ON c.cloud = h.cloud AND c.snapshot_ts = h.snapshot_ts AND c.ip = h.ip
                     AND c.feature = f.feature
),
states AS (
  SELECT *, CASE WHEN on_lines > 0 THEN 'on' WHEN off_lines > 0 THEN 'off' ELSE 'absent' END AS state
  FROM status WHERE on_lines IS NOT NULL
),
mount_plan AS (
  SELECT cloud, snapshot_ts, ip, pos, changed, changed::BIGINT AS amount FROM (
    SELECT *, coalesce(sum(changed::INT) OVER (PARTITION BY cloud, snapshot_ts ORDER BY pos, ip
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM (SELECT *, coalesce(off_lines = 1, false) AND answered AS changed FROM status WHERE feature = 'mount')
  ) WHERE before < 20
)
