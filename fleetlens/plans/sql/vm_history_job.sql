WITH states AS (
  SELECT cloud, vm_id, snapshot_ts,
         CASE WHEN min(source) = max(source) THEN min(source) ELSE 'both' END AS presence,
         min(status) FILTER (source = 'provider') AS status
  FROM vm_listings WHERE NOT contains(cloud, 'amazon') GROUP BY ALL),
listings AS (
  SELECT cloud, snapshot_ts, row_number() OVER w AS n, lead(snapshot_ts) OVER w AS next_ts
  FROM (SELECT DISTINCT cloud, snapshot_ts FROM vm_listings) WINDOW w AS (PARTITION BY cloud ORDER BY snapshot_ts)),
steps AS (
  SELECT *, lag(struct_pack(n, presence, status)) OVER (PARTITION BY cloud, vm_id ORDER BY n)
            IS DISTINCT FROM struct_pack(n := n - 1, presence, status) AS starts
  FROM states JOIN listings USING (cloud, snapshot_ts)),
runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cloud, vm_id ORDER BY n) AS run FROM steps)
SELECT cloud, vm_id, min(snapshot_ts) AS valid_from, max_by(struct_pack(next_ts), n).next_ts AS valid_to,
       any_value(presence) AS presence, any_value(status) AS status, count(*) AS listings
FROM runs GROUP BY cloud, vm_id, run
