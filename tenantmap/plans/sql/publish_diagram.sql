SELECT TIMESTAMP '2026-12-07 12:00:00' AS snapshot_ts, CAST(rank AS BIGINT) AS rank, id, name, type, parent,
  relatives, fill, image
FROM ({_flat_nodes})
