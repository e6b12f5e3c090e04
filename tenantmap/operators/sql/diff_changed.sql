WITH d AS ({snapshot_diff})
SELECT key, field, old_value, new_value FROM d WHERE change = 'changed'
