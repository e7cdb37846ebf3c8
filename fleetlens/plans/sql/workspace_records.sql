-- One row per workspace status block: header fields, state, and shutdown else termination time.
WITH l AS (
  SELECT DISTINCT capture_id, cloud, line_no, line FROM capture_lines WHERE kind = 'workspace_status'
), b AS (
  SELECT *, sum(CASE WHEN starts_with(line, '[*] - Workspace #') THEN 1 ELSE 0 END)
              OVER (PARTITION BY capture_id ORDER BY line_no) AS blk
  FROM l
), g AS (
  SELECT capture_id, blk, any_value(cloud) AS cloud,
         min(line_no) FILTER (WHERE starts_with(line, '[*] - Workspace #')) AS line_no,
         max(regexp_extract(line, '#(\d+)', 1)) FILTER (WHERE starts_with(line, '[*] - Workspace #')) AS vm_id,
         max(nullif(regexp_extract(line, '#\d+\.?\s+(\S+)', 1), ''))
           FILTER (WHERE starts_with(line, '[*] - Workspace #')) AS ip,
         max(trim(regexp_extract(line, '\[([^\]]*)\]\s*$', 1)))
           FILTER (WHERE starts_with(line, '[*] - Workspace #')) AS hostname,
         max(trim(substr(trim(line), 7))) FILTER (WHERE starts_with(trim(line), 'State:')) AS state,
         max(try_strptime(trim(substr(trim(line), 15)), '%a %b %d %H:%M:%S %Z %Y'))
           FILTER (WHERE starts_with(trim(line), 'Shutdown time:')) AS shutdown,
         max(try_strptime(trim(substr(trim(line), 18)), '%a %b %d %H:%M:%S %Z %Y'))
           FILTER (WHERE starts_with(trim(line), 'Termination time:')) AS termination
  FROM b WHERE blk > 0 GROUP BY capture_id, blk
)
SELECT capture_id, line_no, cloud, vm_id, ip, hostname, state, coalesce(shutdown, termination) AS shutdown_ts FROM g
