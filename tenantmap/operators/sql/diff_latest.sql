WITH h AS ({change_history})
SELECT * FROM h WHERE new_ts = (SELECT max(CAST(snapshot_ts AS TIMESTAMP)) FROM snapshots)
