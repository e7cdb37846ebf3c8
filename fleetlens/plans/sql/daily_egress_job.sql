-- with: _network_base
SELECT ip AS entity, ts, 'send' AS name, 'Belle-servers' AS cluster, 'Network' AS metric_group,
       sent_bytes::BIGINT AS value, 'bytes' AS unit, 600::BIGINT AS ttl_s
FROM egress
