SELECT DISTINCT CAST(snapshot_ts AS TIMESTAMP) AS snapshot_ts,
  NULLIF(CASE WHEN length(id) >= 2 AND starts_with(id, '"') AND ends_with(id, '"')
              THEN substr(id, 2, length(id) - 2) ELSE id END, '') AS id,
  NULLIF(name, '') AS name, NULLIF(type, '') AS type, NULLIF(parent, '') AS parent,
  NULLIF(relatives, '') AS relatives, NULLIF(fill, '') AS fill, NULLIF(image, '') AS image
FROM snapshots
