WITH k AS ({latest_row_per_key})
SELECT n.id, n.name, n.type, n.parent, n.relatives, n.fill, n.image FROM k n
WHERE n.snapshot_ts = (SELECT max(CAST(snapshot_ts AS TIMESTAMP)) FROM snapshots
                       WHERE CAST(CAST(snapshot_ts AS TIMESTAMP) AS DATE) = DATE '2026-11-13')
  AND NOT EXISTS (SELECT 1 FROM k o WHERE o.id IS NOT DISTINCT FROM n.id
                  AND o.snapshot_ts = (SELECT max(CAST(snapshot_ts AS TIMESTAMP)) FROM snapshots
                                       WHERE CAST(CAST(snapshot_ts AS TIMESTAMP) AS DATE) = DATE '2026-11-12'))
