-- with: _audit_base
SELECT i.cloud, i.snapshot_ts, sum(i.payloads)::BIGINT AS running_on_flagged,
       sum(len(i.idle_slots))::BIGINT AS idle_slot_count
FROM idle i JOIN new_hosts n USING (cloud, snapshot_ts, ip)
WHERE len(i.idle_slots) > 0
GROUP BY i.cloud, i.snapshot_ts
