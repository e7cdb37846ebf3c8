-- Shared definitions of the fleet checks: host rounds, distinct processes,
-- pilot walks, idle ages, fillers and host summaries.
hosts AS (
  SELECT cloud, snapshot_ts, ip, min(pos) AS pos, bool_or(answered) AS reachable,
         max(cpus) AS max_cpus
  FROM host_rounds GROUP BY cloud, snapshot_ts, ip
),
procs AS (
  SELECT DISTINCT cloud, snapshot_ts, ip, pid, ppid, owner, cmd, trim(cmd) AS tcmd
  FROM proc_snapshots
),
counts AS (
  SELECT cloud, snapshot_ts, ip,
         count(*) FILTER (WHERE starts_with(tcmd, 'basf2')) AS payloads,
         count(*) FILTER (WHERE starts_with(tcmd, 'condor_starter')) AS pilots
  FROM procs GROUP BY cloud, snapshot_ts, ip
),
host_counts AS (
  SELECT h.cloud, h.snapshot_ts, h.ip, h.pos, h.reachable,
         CASE WHEN h.reachable THEN coalesce(c.payloads, 0) END::BIGINT AS payloads,
         CASE WHEN h.reachable THEN coalesce(c.pilots, 0) END::BIGINT AS pilots,
         CASE WHEN h.reachable THEN coalesce(h.max_cpus, 0) END::BIGINT AS cpus
  FROM hosts h LEFT JOIN counts c USING (cloud, snapshot_ts, ip)
),
first_child AS (
  SELECT cloud, snapshot_ts, ip, ppid AS parent, min(pid) AS child
  FROM procs GROUP BY cloud, snapshot_ts, ip, ppid
),
walk AS (
  SELECT cloud, snapshot_ts, ip, pid AS pilot_pid, pid AS cur, 0 AS depth
  FROM procs WHERE starts_with(tcmd, 'condor_starter')
  UNION ALL
  SELECT w.cloud, w.snapshot_ts, w.ip, w.pilot_pid, f.child, w.depth + 1
  FROM walk w
  JOIN procs p ON p.cloud = w.cloud AND p.snapshot_ts = w.snapshot_ts AND p.ip = w.ip AND p.pid = w.cur
  JOIN first_child f ON f.cloud = w.cloud AND f.snapshot_ts = w.snapshot_ts AND f.ip = w.ip
                    AND f.parent = w.cur
  WHERE NOT contains(p.tcmd, 'basf2') AND w.depth < 32
),
walk_end AS (
  SELECT cloud, snapshot_ts, ip, pilot_pid, arg_max(cur, depth) AS leaf_pid, max(depth) AS depth
  FROM walk GROUP BY cloud, snapshot_ts, ip, pilot_pid
),
leaves AS (
  SELECT e.cloud, e.snapshot_ts, e.ip, e.pilot_pid, e.leaf_pid, e.depth::BIGINT AS depth,
         contains(p.tcmd, 'basf2') AS has_payload,
         (e.depth = 32 AND NOT contains(p.tcmd, 'basf2') AND f.child IS NOT NULL) AS hit_cap
  FROM walk_end e
  JOIN procs p ON p.cloud = e.cloud AND p.snapshot_ts = e.snapshot_ts AND p.ip = e.ip AND p.pid = e.leaf_pid
  LEFT JOIN first_child f ON f.cloud = e.cloud AND f.snapshot_ts = e.snapshot_ts AND f.ip = e.ip
                         AND f.parent = e.leaf_pid
),
boxes AS (
  SELECT cloud, snapshot_ts, ip, ppid AS pilot_pid,
         CASE WHEN contains(arg, '/') THEN regexp_extract(arg, '^(.*)/[^/]*$', 1) END AS sandbox
  FROM (
    SELECT cloud, snapshot_ts, ip, ppid,
           list_filter(regexp_split_to_array(trim(arg_min(cmd, pid)), '\s+'), lambda x: x <> '')[2] AS arg
    FROM procs WHERE contains(cmd, 'condor') GROUP BY cloud, snapshot_ts, ip, ppid
  )
),
box_jdl AS (
  SELECT cloud, snapshot_ts, ip, sandbox,
         first(job_id ORDER BY mtime DESC, name ASC) FILTER (WHERE kind = 'jdl') AS job_id,
         count(*) FILTER (WHERE kind = 'jdl') > 0 AS has_jdl,
         max(mtime) FILTER (WHERE kind = 'pilot_log') AS pilot_log_mtime
  FROM sandbox_files GROUP BY cloud, snapshot_ts, ip, sandbox
),
box_work AS (
  SELECT cloud, snapshot_ts, ip, sandbox, job_id, max(mtime) AS work_mtime
  FROM sandbox_files WHERE kind = 'work' GROUP BY cloud, snapshot_ts, ip, sandbox, job_id
),
idle_ages AS (
  SELECT l.cloud, l.snapshot_ts, l.ip, l.pilot_pid, l.leaf_pid, b.sandbox,
         CASE WHEN j.has_jdl THEN coalesce((epoch_us(l.snapshot_ts) // 1000000)
                                  - (epoch_us(date_trunc('minute', w.work_mtime)) // 1000000), 0)
              WHEN j.pilot_log_mtime IS NOT NULL THEN (epoch_us(l.snapshot_ts) // 1000000)
                                  - (epoch_us(date_trunc('minute', j.pilot_log_mtime)) // 1000000)
              ELSE 0 END::BIGINT AS idle_s
  FROM leaves l
  LEFT JOIN boxes b USING (cloud, snapshot_ts, ip, pilot_pid)
  LEFT JOIN box_jdl j ON j.cloud = l.cloud AND j.snapshot_ts = l.snapshot_ts AND j.ip = l.ip
                     AND j.sandbox = b.sandbox
  LEFT JOIN box_work w ON w.cloud = l.cloud AND w.snapshot_ts = l.snapshot_ts AND w.ip = l.ip
                      AND w.sandbox = b.sandbox AND w.job_id = j.job_id
  WHERE NOT l.has_payload
),
fillers AS (
  SELECT cloud, snapshot_ts, ip, sum(coalesce(fl, 0))::BIGINT AS fillers
  FROM (
    SELECT cloud, snapshot_ts, ip, sandbox, pilot_dir,
           first(filler_lines ORDER BY mtime DESC, name ASC) AS fl
    FROM sandbox_files WHERE kind = 'jdl' AND starts_with(pilot_dir, 'DIRAC')
    GROUP BY cloud, snapshot_ts, ip, sandbox, pilot_dir
  ) GROUP BY cloud, snapshot_ts, ip
),
idle_max AS (
  SELECT c.cloud, c.snapshot_ts, c.ip,
         CASE WHEN c.payloads = c.pilots THEN 0
              ELSE greatest(coalesce(a.max_idle, 0), 0) END::BIGINT AS idle_s
  FROM host_counts c
  LEFT JOIN (SELECT cloud, snapshot_ts, ip, max(idle_s) AS max_idle FROM idle_ages
             GROUP BY cloud, snapshot_ts, ip) a USING (cloud, snapshot_ts, ip)
  WHERE c.reachable
),
summary AS (
  SELECT c.cloud, c.snapshot_ts, c.ip, c.reachable, c.payloads,
         CASE WHEN c.reachable THEN coalesce(f.fillers, 0) END::BIGINT AS fillers,
         c.pilots, c.cpus,
         CASE WHEN c.reachable THEN coalesce(i.idle_s, 0) END::BIGINT AS idle_s
  FROM host_counts c
  LEFT JOIN fillers f USING (cloud, snapshot_ts, ip)
  LEFT JOIN idle_max i USING (cloud, snapshot_ts, ip)
),
figures AS (
  SELECT cloud, snapshot_ts, payload_jobs, filler_jobs, all_jobs, cpus, vms,
         CASE WHEN all_jobs = 0 THEN 0 ELSE (100 * payload_jobs) // all_jobs END AS payload_ratio,
         CASE WHEN all_jobs = 0 THEN 0 ELSE (100 * filler_jobs) // all_jobs END AS filler_ratio,
         CASE WHEN cpus = 0 THEN 0 ELSE (100 * all_jobs) // cpus END AS slot_ratio,
         stalled_vms,
         CASE WHEN stalled_vms = 0 THEN 0 ELSE (stalled_idle // stalled_vms) // 60 END AS avg_idle_min
  FROM (
    SELECT cloud, snapshot_ts,
           sum(coalesce(payloads, 0))::BIGINT AS payload_jobs,
           sum(coalesce(fillers, 0))::BIGINT AS filler_jobs,
           sum(coalesce(pilots, 0))::BIGINT AS all_jobs,
           sum(coalesce(cpus, 0))::BIGINT AS cpus,
           count(*)::BIGINT AS vms,
           count(*) FILTER (WHERE coalesce(idle_s, 0) <> 0 OR NOT reachable)::BIGINT AS stalled_vms,
           sum(CASE WHEN coalesce(idle_s, 0) <> 0 OR NOT reachable THEN coalesce(idle_s, 0) ELSE 0 END)::BIGINT
             AS stalled_idle
    FROM summary GROUP BY cloud, snapshot_ts
  )
)
