-- Process rows of captured process listings: owner, pid, ppid and the rest of the line.
WITH l AS (
  SELECT DISTINCT capture_id, cloud, captured_ts, line_no, trim(line) AS t
  FROM capture_lines WHERE kind = 'ps'
), p AS (
  SELECT capture_id, line_no, cloud, captured_ts,
         regexp_extract(t, '^(\S+)\s+(\d+)\s+(\d+)\s+(\S.*)$', 1) AS owner,
         TRY_CAST(regexp_extract(t, '^(\S+)\s+(\d+)\s+(\d+)\s+(\S.*)$', 2) AS BIGINT) AS pid,
         TRY_CAST(regexp_extract(t, '^(\S+)\s+(\d+)\s+(\d+)\s+(\S.*)$', 3) AS BIGINT) AS ppid,
         trim(regexp_extract(t, '^(\S+)\s+(\d+)\s+(\d+)\s+(\S.*)$', 4)) AS cmd
  FROM l WHERE regexp_matches(t, '^(\S+)\s+(\d+)\s+(\d+)\s+(\S.*)$')
)
SELECT * FROM p WHERE pid IS NOT NULL AND ppid IS NOT NULL
