-- with: _network_base
-- source tx_counters: SELECT * FROM tx_counters WHERE epoch_us(received_ts) - epoch_us(ts) <= 600000000
SELECT ip, ts, sent_bytes::BIGINT AS sent_bytes FROM egress
