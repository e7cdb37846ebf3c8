-- with: _rollout_base
SELECT cloud, snapshot_ts, ip, pos, flips, counted FROM (
  SELECT *, coalesce(sum(counted::INT) OVER (PARTITION BY cloud, snapshot_ts ORDER BY pos, ip
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM (SELECT cloud, snapshot_ts, ip, pos, count(*) FILTER (WHERE off_lines = 1)::BIGINT AS flips,
               count(*) FILTER (WHERE off_lines = 1) = 3 AS counted
        FROM status GROUP BY cloud, snapshot_ts, ip, pos)
) WHERE before < 20
