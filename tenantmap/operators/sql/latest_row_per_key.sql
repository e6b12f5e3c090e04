SELECT snapshot_ts, id, name, type, parent, relatives, fill, image FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_ts, id ORDER BY type DESC NULLS LAST, name DESC NULLS LAST,
      parent DESC NULLS LAST, relatives DESC NULLS LAST, fill DESC NULLS LAST, image DESC NULLS LAST) AS rn
  FROM ({clean_snapshots}) c
) WHERE rn = 1
