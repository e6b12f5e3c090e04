WITH k AS ({latest_row_per_key}),
t AS (SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_ts
      FROM (SELECT DISTINCT snapshot_ts FROM k)),
p AS (SELECT prev_ts AS old_ts, snapshot_ts AS new_ts FROM t WHERE prev_ts IS NOT NULL),
o AS (SELECT p.old_ts, p.new_ts, k.* EXCLUDE (snapshot_ts) FROM p JOIN k ON k.snapshot_ts = p.old_ts),
n AS (SELECT p.old_ts, p.new_ts, k.* EXCLUDE (snapshot_ts) FROM p JOIN k ON k.snapshot_ts = p.new_ts),
j AS (
  SELECT coalesce(o.old_ts, n.old_ts) AS old_ts, coalesce(o.new_ts, n.new_ts) AS new_ts,
    coalesce(o.id, n.id) AS key, o.new_ts IS NOT NULL AS in_old, n.new_ts IS NOT NULL AS in_new,
    o.name AS o_name, n.name AS n_name, o.type AS o_type, n.type AS n_type, o.parent AS o_parent,
    n.parent AS n_parent, o.relatives AS o_relatives, n.relatives AS n_relatives, o.fill AS o_fill,
    n.fill AS n_fill, o.image AS o_image, n.image AS n_image
  FROM o FULL OUTER JOIN n ON o.new_ts = n.new_ts AND o.id IS NOT DISTINCT FROM n.id
)
SELECT old_ts, new_ts, key, 'added' AS change, NULL::VARCHAR AS field, NULL::VARCHAR AS old_value,
       NULL::VARCHAR AS new_value FROM j WHERE NOT in_old
UNION ALL SELECT old_ts, new_ts, key, 'removed', NULL, NULL, NULL FROM j WHERE NOT in_new
UNION ALL SELECT old_ts, new_ts, key, 'changed', 'name', o_name, n_name FROM j
  WHERE in_old AND in_new AND o_name IS DISTINCT FROM n_name
UNION ALL SELECT old_ts, new_ts, key, 'changed', 'type', o_type, n_type FROM j
  WHERE in_old AND in_new AND o_type IS DISTINCT FROM n_type
UNION ALL SELECT old_ts, new_ts, key, 'changed', 'parent', o_parent, n_parent FROM j
  WHERE in_old AND in_new AND o_parent IS DISTINCT FROM n_parent
UNION ALL SELECT old_ts, new_ts, key, 'changed', 'relatives', o_relatives, n_relatives FROM j
  WHERE in_old AND in_new AND o_relatives IS DISTINCT FROM n_relatives
UNION ALL SELECT old_ts, new_ts, key, 'changed', 'fill', o_fill, n_fill FROM j
  WHERE in_old AND in_new AND o_fill IS DISTINCT FROM n_fill
UNION ALL SELECT old_ts, new_ts, key, 'changed', 'image', o_image, n_image FROM j
  WHERE in_old AND in_new AND o_image IS DISTINCT FROM n_image
