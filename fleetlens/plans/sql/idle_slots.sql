-- with: _audit_base
SELECT *, len(idle_slots)::BIGINT AS idle_count FROM idle
