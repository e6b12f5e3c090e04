SELECT snapshot_ts, id, count(*) AS n_rows FROM ({clean_snapshots}) c
GROUP BY snapshot_ts, id HAVING count(*) > 1
