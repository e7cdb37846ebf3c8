-- Depth and root of every process, by walking down from the roots one level at a time.
WITH RECURSIVE p AS (
  SELECT DISTINCT cloud, snapshot_ts, ip, pid, ppid FROM proc_snapshots
), roots AS (
  SELECT a.* FROM p a
  WHERE NOT EXISTS (SELECT 1 FROM p b WHERE b.cloud = a.cloud AND b.snapshot_ts = a.snapshot_ts
                    AND b.ip = a.ip AND b.pid = a.ppid AND b.pid <> a.pid)
), walk(cloud, snapshot_ts, ip, pid, depth, root_pid) AS (
  SELECT cloud, snapshot_ts, ip, pid, CAST(0 AS BIGINT), pid FROM roots
  UNION ALL
  SELECT c.cloud, c.snapshot_ts, c.ip, c.pid, w.depth + 1, w.root_pid
  FROM p c JOIN walk w ON c.cloud = w.cloud AND c.snapshot_ts = w.snapshot_ts AND c.ip = w.ip
                      AND c.ppid = w.pid AND c.pid <> c.ppid
)
SELECT cloud, snapshot_ts, ip, pid, depth, root_pid FROM walk
