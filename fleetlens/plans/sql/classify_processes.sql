-- with: _fleet_base
SELECT cloud, snapshot_ts, ip, pid, ppid, owner, cmd,
       starts_with(tcmd, 'condor_starter') AS is_pilot, starts_with(tcmd, 'basf2') AS is_payload
FROM procs
