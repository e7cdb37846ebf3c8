-- Job rows of captured queue listings: id 'cluster.proc', run time D+HH:MM:SS in seconds, status.
WITH l AS (
  SELECT DISTINCT capture_id, cloud, captured_ts, line_no,
         list_filter(string_split_regex(trim(line), '\s+'), lambda x: x <> '') AS toks
  FROM capture_lines WHERE kind = 'queue'
)
SELECT capture_id, line_no, cloud, captured_ts, toks[1] AS job_id,
       CASE WHEN regexp_matches(toks[5], '^(\d+)\+(\d+):(\d+):(\d+)$') THEN
         TRY_CAST(regexp_extract(toks[5], '^(\d+)\+(\d+):(\d+):(\d+)$', 1) AS BIGINT) * 86400
         + TRY_CAST(regexp_extract(toks[5], '^(\d+)\+(\d+):(\d+):(\d+)$', 2) AS BIGINT) * 3600
         + TRY_CAST(regexp_extract(toks[5], '^(\d+)\+(\d+):(\d+):(\d+)$', 3) AS BIGINT) * 60
         + TRY_CAST(regexp_extract(toks[5], '^(\d+)\+(\d+):(\d+):(\d+)$', 4) AS BIGINT) END AS run_seconds,
       toks[6] AS status
FROM l WHERE regexp_matches(toks[1], '^\d+\.\d+$')
