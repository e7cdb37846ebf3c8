-- with: _fleet_base
SELECT p.cloud, p.snapshot_ts, p.ip, p.pid, p.ppid, p.owner, p.cmd
FROM procs p
WHERE p.ppid NOT IN (0, 1)
  AND NOT EXISTS (SELECT 1 FROM procs q WHERE q.cloud = p.cloud AND q.snapshot_ts = p.snapshot_ts
                  AND q.ip = p.ip AND q.pid = p.ppid)
