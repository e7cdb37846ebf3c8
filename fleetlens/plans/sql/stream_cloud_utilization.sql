-- with: _fleet_base
-- source host_rounds: SELECT * FROM host_rounds WHERE epoch_us(collected_ts) - epoch_us(snapshot_ts) <= 600000000
SELECT * FROM figures
