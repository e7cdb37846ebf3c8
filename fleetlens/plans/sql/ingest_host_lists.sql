-- Hosts of captured host lists: first position of each address over the capture's tokens in order.
WITH l AS (
  SELECT DISTINCT capture_id, cloud, captured_ts, line_no, line FROM capture_lines WHERE kind = 'ip_list'
), t AS (
  SELECT *, list_filter(string_split_regex(line, '\s+'), lambda x: x <> '') AS toks FROM l
), o AS (
  SELECT *, coalesce(sum(len(toks)) OVER (PARTITION BY capture_id ORDER BY line_no
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM t
), u AS (
  SELECT capture_id, cloud, captured_ts, off, unnest(toks) AS ip, generate_subscripts(toks, 1) AS i FROM o
)
SELECT capture_id, any_value(cloud) AS cloud, any_value(captured_ts) AS captured_ts, ip,
       CAST(min(off + i) AS BIGINT) AS pos
FROM u GROUP BY capture_id, ip
