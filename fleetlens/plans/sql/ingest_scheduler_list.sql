-- Scheduler VM rows: VM lines before the first 'Total' line, paired by rank with the image lines after it.
WITH l AS (
  SELECT DISTINCT capture_id, cloud, captured_ts, line_no, line
  FROM capture_lines WHERE kind = 'scheduler_list'
), tot AS (
  SELECT capture_id, min(line_no) AS total_no FROM l WHERE starts_with(line, 'Total') GROUP BY capture_id
), s AS (
  SELECT l.*, tot.total_no FROM l LEFT JOIN tot USING (capture_id) WHERE trim(line) <> ''
), vms AS (
  SELECT capture_id, cloud, captured_ts,
         CAST(row_number() OVER (PARTITION BY capture_id ORDER BY line_no) AS BIGINT) AS pos,
         list_filter(string_split_regex(trim(line), '\s+'), lambda x: x <> '') AS toks
  FROM s WHERE total_no IS NULL OR line_no < total_no
), imgs AS (
  SELECT capture_id, CAST(row_number() OVER (PARTITION BY capture_id ORDER BY line_no) AS BIGINT) AS pos,
         trim(line) AS image
  FROM s WHERE line_no > total_no
)
SELECT v.capture_id, v.cloud, v.captured_ts, v.pos, v.toks[1] AS vm_id, v.toks[2] AS hostname, i.image
FROM vms v LEFT JOIN imgs i USING (capture_id, pos)
