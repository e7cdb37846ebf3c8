-- with: _network_base
SELECT ip, ts, sent_bytes::BIGINT AS sent_bytes FROM egress
