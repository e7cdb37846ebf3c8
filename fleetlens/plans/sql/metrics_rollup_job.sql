-- source cloud_metrics: @cloud_metrics_publish
-- source traffic_metrics: @daily_egress_job
WITH metrics AS (SELECT * FROM cloud_metrics UNION ALL SELECT * FROM traffic_metrics),
periods AS (SELECT *, 'hour' AS period, date_trunc('hour', ts) AS start FROM metrics
            UNION ALL SELECT *, 'day', date_trunc('day', ts) FROM metrics)
SELECT entity, name, period, start, unit, count(*) AS samples, min(value) AS min_value, max(value) AS max_value,
       sum(value)::DOUBLE / count(*) AS mean_value, arg_max(value, ts) AS last_value
FROM periods WHERE value IS NOT NULL GROUP BY entity, name, period, start, unit
