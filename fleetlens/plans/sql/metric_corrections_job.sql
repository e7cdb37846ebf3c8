-- source published: @cloud_metrics_publish
-- source in_time: @_metrics_in_time
SELECT entity, ts, name, n.unit, o.value AS old_value, n.value AS new_value
FROM (SELECT * FROM published) n JOIN (SELECT * FROM in_time) o USING (entity, ts, name)
WHERE n.value IS DISTINCT FROM o.value
