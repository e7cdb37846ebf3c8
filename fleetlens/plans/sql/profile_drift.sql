-- with: _rollout_base
SELECT cloud, ip, feature, snapshot_ts, prev_ts, prev_state, state FROM (
  SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(state) OVER w AS prev_state
  FROM states WINDOW w AS (PARTITION BY cloud, ip, feature ORDER BY snapshot_ts)
) WHERE prev_state IS NOT NULL AND prev_state <> state
