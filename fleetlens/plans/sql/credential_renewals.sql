SELECT owner, count(*)::BIGINT AS checks, count(*) FILTER (WHERE local_ttl_s > prev)::BIGINT AS renewals,
       min(local_ttl_s) AS min_local_ttl_s
FROM (
  SELECT owner, snapshot_ts, local_ttl_s,
         lag(local_ttl_s) OVER (PARTITION BY owner ORDER BY snapshot_ts) AS prev
  FROM (SELECT DISTINCT owner, snapshot_ts, local_ttl_s FROM credentials WHERE local_ttl_s IS NOT NULL)
) GROUP BY owner
