WITH k AS ({latest_row_per_key}),
t AS (SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_ts
      FROM (SELECT DISTINCT snapshot_ts FROM k)),
links AS (
  SELECT DISTINCT snapshot_ts, src, dst, kind FROM (
    SELECT snapshot_ts, unnest(string_split(parent, ',')) AS src, id AS dst, 'parent' AS kind FROM k
    WHERE parent IS NOT NULL
    UNION ALL
    SELECT snapshot_ts, id, unnest(string_split(relatives, ',')), 'relative' FROM k WHERE relatives IS NOT NULL
  ) WHERE src IS NOT NULL AND dst IS NOT NULL
),
p AS (SELECT prev_ts AS old_ts, snapshot_ts AS new_ts FROM t WHERE prev_ts IS NOT NULL)
SELECT p.old_ts, p.new_ts, n.src, n.dst, n.kind, 'added' AS change
FROM p JOIN links n ON n.snapshot_ts = p.new_ts
WHERE NOT EXISTS (SELECT 1 FROM links o WHERE o.snapshot_ts = p.old_ts AND o.src = n.src AND o.dst = n.dst
                  AND o.kind = n.kind)
UNION ALL
SELECT p.old_ts, p.new_ts, o.src, o.dst, o.kind, 'removed'
FROM p JOIN links o ON o.snapshot_ts = p.old_ts
WHERE NOT EXISTS (SELECT 1 FROM links n WHERE n.snapshot_ts = p.new_ts AND o.src = n.src AND o.dst = n.dst
                  AND o.kind = n.kind)
