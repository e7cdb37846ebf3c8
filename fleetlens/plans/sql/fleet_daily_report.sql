-- with: _fleet_base
SELECT f.cloud, f.day, f.rounds, f.mean_payload_ratio, f.max_stalled_vms,
       coalesce(u.unreachable, 0)::BIGINT AS unreachable
FROM (SELECT cloud, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, count(*)::BIGINT AS rounds,
             avg(payload_ratio) AS mean_payload_ratio, max(stalled_vms)::BIGINT AS max_stalled_vms
      FROM figures GROUP BY ALL) f
LEFT JOIN (SELECT cloud, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, count(*) AS unreachable
           FROM hosts WHERE NOT reachable GROUP BY ALL) u USING (cloud, day)
