WITH h AS ({change_history})
SELECT key, change, field, old_value, new_value FROM h
WHERE old_ts = (SELECT max(CAST(snapshot_ts AS TIMESTAMP)) FROM snapshots
                WHERE CAST(CAST(snapshot_ts AS TIMESTAMP) AS DATE) = DATE '2026-11-12')
  AND new_ts = (SELECT max(CAST(snapshot_ts AS TIMESTAMP)) FROM snapshots
                WHERE CAST(CAST(snapshot_ts AS TIMESTAMP) AS DATE) = DATE '2026-11-13')
