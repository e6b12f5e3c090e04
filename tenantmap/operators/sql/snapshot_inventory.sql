SELECT CAST(snapshot_ts AS TIMESTAMP) AS snapshot_ts,
  CAST(row_number() OVER (ORDER BY snapshot_ts DESC) AS INTEGER) AS rank,
  n_rows, n_ids, first_landed, last_landed
FROM (
  SELECT snapshot_ts, count(*) AS n_rows,
    count(DISTINCT NULLIF(CASE WHEN length(id) >= 2 AND starts_with(id, '"') AND ends_with(id, '"')
              THEN substr(id, 2, length(id) - 2) ELSE id END, '')) AS n_ids,
    CAST(min(landed_at) AS TIMESTAMP) AS first_landed, CAST(max(landed_at) AS TIMESTAMP) AS last_landed
  FROM snapshots GROUP BY snapshot_ts)
