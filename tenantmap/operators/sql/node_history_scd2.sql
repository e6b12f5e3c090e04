WITH k AS ({latest_row_per_key}),
t AS (SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_ts,
             lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
      FROM (SELECT DISTINCT snapshot_ts FROM k)),
f AS (
  SELECT k.*, t.next_ts,
    CASE WHEN p.snapshot_ts IS NULL THEN 1
         WHEN p.name IS DISTINCT FROM k.name OR p.type IS DISTINCT FROM k.type OR p.parent IS DISTINCT FROM k.parent
           OR p.relatives IS DISTINCT FROM k.relatives OR p.fill IS DISTINCT FROM k.fill
           OR p.image IS DISTINCT FROM k.image THEN 1 ELSE 0 END AS starts
  FROM k JOIN t ON t.snapshot_ts = k.snapshot_ts
  LEFT JOIN k p ON p.snapshot_ts = t.prev_ts AND p.id IS NOT DISTINCT FROM k.id
),
v AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY snapshot_ts ROWS UNBOUNDED PRECEDING) AS version FROM f)
SELECT id, min(snapshot_ts) AS valid_from, arg_max_null(next_ts, snapshot_ts) AS valid_to,
  any_value(name) AS name, any_value(type) AS type, any_value(parent) AS parent,
  any_value(relatives) AS relatives, any_value(fill) AS fill, any_value(image) AS image
FROM v GROUP BY id, version
