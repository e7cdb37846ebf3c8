-- with: _rollout_base
-- source summaries: @host_summary
, placed AS (
  SELECT s.*, (SELECT max(c.snapshot_ts) FROM states c WHERE c.cloud = s.cloud AND c.ip = s.ip
               AND c.snapshot_ts <= s.snapshot_ts) AS capture
  FROM (SELECT * FROM summaries) s WHERE s.reachable
)
SELECT p.cloud, p.snapshot_ts::DATE AS day, t.feature, t.state, count(DISTINCT p.ip) AS hosts, count(*) AS host_rounds,
       sum(p.pilots)::BIGINT AS pilots, sum(p.payloads)::BIGINT AS payloads,
       CASE WHEN sum(p.pilots) = 0 THEN 0 ELSE (100 * sum(p.payloads)) // sum(p.pilots) END::BIGINT AS payload_ratio,
       count(*) FILTER (WHERE p.idle_s > 0) AS stalled_rounds
FROM placed p JOIN states t ON t.cloud = p.cloud AND t.ip = p.ip AND t.snapshot_ts = p.capture
GROUP BY ALL
