-- with: _network_base
SELECT day, rank, ip, sent_bytes FROM (
  SELECT day, ip, sent_bytes,
         row_number() OVER (PARTITION BY day ORDER BY sent_bytes DESC, ip) AS rank
  FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, ip, sum(sent)::BIGINT AS sent_bytes FROM deltas GROUP BY ALL)
) WHERE rank <= 10
