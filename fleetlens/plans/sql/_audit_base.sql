-- Shared definitions of the slot audit checks (payload: 'bash basf2exec.sh' prefix).
hosts AS (
  SELECT cloud, snapshot_ts, ip, min(pos) AS pos, bool_or(answered) AS reachable,
         max(cpus) AS max_cpus
  FROM host_rounds GROUP BY cloud, snapshot_ts, ip
),
procs AS (
  SELECT DISTINCT cloud, snapshot_ts, ip, pid, ppid, owner, cmd, trim(cmd) AS tcmd
  FROM proc_snapshots
),
audit AS (
  SELECT h.cloud, h.snapshot_ts, h.ip,
         coalesce(c.payloads, 0)::BIGINT AS payloads, coalesce(c.pilots, 0)::BIGINT AS pilots,
         coalesce(h.max_cpus, 0)::BIGINT AS cpus, coalesce(c.owners, []) AS owners
  FROM hosts h
  LEFT JOIN (
    SELECT cloud, snapshot_ts, ip,
           count(*) FILTER (WHERE starts_with(tcmd, 'bash basf2exec.sh')) AS payloads,
           count(*) FILTER (WHERE starts_with(tcmd, 'condor_starter')) AS pilots,
           list_distinct(list(owner) FILTER (WHERE starts_with(tcmd, 'bash basf2exec.sh'))) AS owners
    FROM procs GROUP BY cloud, snapshot_ts, ip
  ) c USING (cloud, snapshot_ts, ip)
  WHERE h.reachable
),
idle AS (
  SELECT cloud, snapshot_ts, ip, payloads, pilots,
         list_filter([printf('slot%02d', i) FOR i IN range(1, 9)], lambda s: NOT list_contains(owners, s))
           AS idle_slots
  FROM audit WHERE payloads < pilots OR payloads = 0
),
new_hosts AS (
  SELECT h.cloud, h.snapshot_ts, h.ip, h.pos FROM hosts h
  WHERE NOT EXISTS (SELECT 1 FROM accepted_hosts a WHERE a.cloud = h.cloud AND a.ip = h.ip)
)
