-- with: _audit_base
SELECT cloud, ip, day, answered_rounds, underfilled_rounds, underfilled_share FROM (
  SELECT cloud, ip, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, count(*)::BIGINT AS answered_rounds,
         count(*) FILTER (WHERE payloads < pilots OR payloads = 0)::BIGINT AS underfilled_rounds,
         count(*) FILTER (WHERE payloads < pilots OR payloads = 0) / count(*) AS underfilled_share
  FROM audit GROUP BY ALL
) WHERE underfilled_share > 0.5
