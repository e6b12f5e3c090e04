SELECT min(snapshot_ts) AS old_ts, max(snapshot_ts) AS new_ts FROM (
  SELECT DISTINCT CAST(snapshot_ts AS TIMESTAMP) AS snapshot_ts FROM snapshots ORDER BY snapshot_ts DESC LIMIT 2)
HAVING count(*) = 2
