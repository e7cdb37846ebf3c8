-- with: _audit_base
SELECT cloud, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, count(*)::BIGINT AS host_rounds,
       (5 * sum(len(idle_slots)))::BIGINT AS idle_slot_minutes
FROM idle GROUP BY ALL
