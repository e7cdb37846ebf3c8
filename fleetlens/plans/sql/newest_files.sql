SELECT cloud, snapshot_ts, ip, sandbox, pilot_dir, kind, job_id, name, mtime, filler_lines
FROM (
  SELECT *, row_number() OVER (PARTITION BY cloud, snapshot_ts, ip, sandbox, pilot_dir
                               ORDER BY mtime DESC, name ASC) AS rn
  FROM sandbox_files WHERE kind = 'jdl'
) WHERE rn = 1
