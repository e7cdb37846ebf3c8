-- with: _network_base
SELECT ip, ts, prev_ts, prev_bytes, tx_bytes FROM ordered WHERE tx_bytes < prev_bytes
