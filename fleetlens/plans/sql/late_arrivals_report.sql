SELECT cloud, CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(collected_ts) - epoch_us(snapshot_ts) > 600000000)::BIGINT AS late_rows,
       max(trunc((epoch_us(collected_ts) - epoch_us(snapshot_ts)) / 1000000))::BIGINT AS max_delay_s
FROM (SELECT DISTINCT * FROM host_rounds) GROUP BY ALL
