-- with: _rollout_base
SELECT cloud, snapshot_ts, ip, pos, feature, on_lines, off_lines FROM status
