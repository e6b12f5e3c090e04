WITH h AS ({change_history}),
k AS ({latest_row_per_key}),
per_id AS (
  SELECT DISTINCT old_ts, new_ts, key, change FROM h
)
SELECT p.old_ts, p.new_ts,
  coalesce((SELECT max(type) FROM k WHERE k.snapshot_ts = p.new_ts AND k.id IS NOT DISTINCT FROM p.key),
           (SELECT max(type) FROM k WHERE k.snapshot_ts = p.old_ts AND k.id IS NOT DISTINCT FROM p.key)) AS node_type,
  p.change, count(*) AS n_ids
FROM per_id p GROUP BY ALL
