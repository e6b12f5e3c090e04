WITH k AS ({latest_row_per_key})
SELECT o.id, o.name, o.type, o.parent, o.relatives, o.fill, o.image FROM k o
WHERE o.snapshot_ts = (SELECT max(CAST(snapshot_ts AS TIMESTAMP)) FROM snapshots
                       WHERE CAST(CAST(snapshot_ts AS TIMESTAMP) AS DATE) = DATE '2026-11-12')
  AND NOT EXISTS (SELECT 1 FROM k n WHERE n.id IS NOT DISTINCT FROM o.id
                  AND n.snapshot_ts = (SELECT max(CAST(snapshot_ts AS TIMESTAMP)) FROM snapshots
                                       WHERE CAST(CAST(snapshot_ts AS TIMESTAMP) AS DATE) = DATE '2026-11-13'))
