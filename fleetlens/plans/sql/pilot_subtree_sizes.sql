-- Descendants of each pilot by following child links, and the payloads among them.
WITH RECURSIVE p AS (
  SELECT DISTINCT cloud, snapshot_ts, ip, pid, ppid, trim(cmd) AS c FROM proc_snapshots
), pilots AS (
  SELECT cloud, snapshot_ts, ip, pid FROM p WHERE starts_with(c, 'condor_starter')
), d(cloud, snapshot_ts, ip, pilot_pid, pid) AS (
  SELECT p.cloud, p.snapshot_ts, p.ip, pl.pid, p.pid
  FROM p JOIN pilots pl ON p.cloud = pl.cloud AND p.snapshot_ts = pl.snapshot_ts AND p.ip = pl.ip
                       AND p.ppid = pl.pid AND p.pid <> p.ppid
  UNION
  SELECT d.cloud, d.snapshot_ts, d.ip, d.pilot_pid, p.pid
  FROM d JOIN p ON p.cloud = d.cloud AND p.snapshot_ts = d.snapshot_ts AND p.ip = d.ip
               AND p.ppid = d.pid AND p.pid <> p.ppid
)
SELECT pl.cloud, pl.snapshot_ts, pl.ip, pl.pid AS pilot_pid,
       CAST(count(q.pid) AS BIGINT) AS descendants,
       CAST(count(q.pid) FILTER (WHERE starts_with(q.c, 'basf2') OR contains(q.c, 'athena.py')) AS BIGINT)
         AS payloads
FROM pilots pl
LEFT JOIN d ON d.cloud = pl.cloud AND d.snapshot_ts = pl.snapshot_ts AND d.ip = pl.ip AND d.pilot_pid = pl.pid
LEFT JOIN p q ON q.cloud = d.cloud AND q.snapshot_ts = d.snapshot_ts AND q.ip = d.ip AND q.pid = d.pid
GROUP BY pl.cloud, pl.snapshot_ts, pl.ip, pl.pid
