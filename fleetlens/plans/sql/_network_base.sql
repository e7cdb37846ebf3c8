-- Shared definitions of the traffic checks: clean samples in (ts, tx_bytes) order.
samples AS (
  SELECT DISTINCT ip, ts, tx_bytes FROM tx_counters WHERE tx_bytes IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY ts, tx_bytes) AS rn,
         lag(tx_bytes) OVER (PARTITION BY ip ORDER BY ts, tx_bytes) AS prev_bytes,
         lag(ts) OVER (PARTITION BY ip ORDER BY ts, tx_bytes) AS prev_ts
  FROM samples
),
egress AS (
  SELECT ip, ts, arg_max(sent_bytes, tx_bytes) AS sent_bytes FROM (
    SELECT ip, ts, tx_bytes,
           tx_bytes - last_value(CASE WHEN rn = 1 OR (hour(timezone('America/Vancouver', ts)) = 0
                                                      AND minute(timezone('America/Vancouver', ts)) = 0)
                                      THEN tx_bytes END IGNORE NULLS)
                      OVER (PARTITION BY ip ORDER BY ts, tx_bytes
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sent_bytes
    FROM ordered
  ) GROUP BY ip, ts
),
deltas AS (
  SELECT ip, ts, CASE WHEN prev_bytes IS NULL THEN 0
                      WHEN tx_bytes - prev_bytes < 0 THEN tx_bytes
                      ELSE tx_bytes - prev_bytes END AS sent
  FROM ordered
)
