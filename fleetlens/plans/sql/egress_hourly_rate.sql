-- with: _network_base
SELECT ip, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour, sum(sent)::BIGINT AS sent_bytes,
       sum(sent) / 3600.0 AS bytes_per_s
FROM deltas GROUP BY ALL
