-- The latest launch of each hostname: boot lines open launches, 'Hostname:' lines name them.
WITH l AS (
  SELECT DISTINCT capture_id, captured_ts, line_no, line FROM capture_lines WHERE kind = 'launch_log'
), n AS (
  SELECT *, sum(CASE WHEN starts_with(line, 'Attempting to boot ') THEN 1 ELSE 0 END)
              OVER (PARTITION BY capture_id ORDER BY line_no) AS k
  FROM l
), boots AS (
  SELECT capture_id, k, regexp_extract(line, '^.*/([^,]*)', 1) AS image,
         TRY_CAST(nullif(regexp_extract(line, 'CPUs=(\d+)', 1), '') AS BIGINT) AS cpus,
         TRY_CAST(nullif(regexp_extract(line, 'RAM=(\d+)', 1), '') AS BIGINT) AS ram_mb
  FROM n WHERE starts_with(line, 'Attempting to boot ')
), names AS (
  SELECT capture_id, k, captured_ts, line_no, trim(substr(trim(line), 10)) AS hostname
  FROM n WHERE starts_with(trim(line), 'Hostname:') AND k > 0
)
SELECT hostname, arg_max(image, (captured_ts, line_no)) AS image, arg_max(cpus, (captured_ts, line_no)) AS cpus,
       arg_max(ram_mb, (captured_ts, line_no)) AS ram_mb, max(captured_ts) AS captured_ts
FROM names JOIN boots USING (capture_id, k) GROUP BY hostname
