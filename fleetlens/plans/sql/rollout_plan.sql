-- with: _rollout_base
SELECT * FROM mount_plan
