-- with: _fleet_base
SELECT cloud, snapshot_ts, payload_jobs, filler_jobs, all_jobs, cpus, vms, payload_ratio,
       filler_ratio, slot_ratio
FROM figures
