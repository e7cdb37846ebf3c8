-- with: _rollout_base
SELECT cloud, snapshot_ts, feature,
       count(*) FILTER (WHERE state = 'on')::BIGINT AS on_hosts,
       count(*) FILTER (WHERE state = 'off')::BIGINT AS off_hosts,
       count(*) FILTER (WHERE state = 'absent')::BIGINT AS absent_hosts
FROM states GROUP BY ALL
