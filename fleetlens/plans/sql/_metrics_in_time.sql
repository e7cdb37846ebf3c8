-- source published: @cloud_metrics_publish
-- source host_rounds: SELECT * REPLACE (answered AND epoch_us(collected_ts) - epoch_us(snapshot_ts) <= 600000000 AS answered, CASE WHEN epoch_us(collected_ts) - epoch_us(snapshot_ts) <= 600000000 THEN cpus END AS cpus) FROM main.host_rounds
SELECT * FROM published
