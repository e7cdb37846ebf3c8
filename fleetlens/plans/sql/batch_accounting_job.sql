SELECT user_name, day, sum(used)::BIGINT AS run_seconds, count(DISTINCT job_id) AS jobs,
       count(DISTINCT job_id) FILTER (WHERE status = 'C') AS completed
FROM (
  SELECT job_id, status, snapshot_ts::DATE AS day,
         CASE WHEN starts_with(submit_dir, '/home/') THEN split_part(submit_dir, '/', 3) END AS user_name,
         CASE WHEN run_seconds >= lag(run_seconds) OVER w THEN run_seconds - lag(run_seconds) OVER w ELSE run_seconds END AS used
  FROM (SELECT DISTINCT * FROM queue_jobs WHERE status IN ('R', 'C') AND run_seconds IS NOT NULL)
  WINDOW w AS (PARTITION BY job_id ORDER BY snapshot_ts)
) GROUP BY user_name, day
