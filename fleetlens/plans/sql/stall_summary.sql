-- with: _fleet_base
SELECT cloud, snapshot_ts, stalled_vms, avg_idle_min FROM figures
