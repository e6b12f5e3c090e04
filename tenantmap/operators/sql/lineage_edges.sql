WITH n AS ({build_nodes}),
e AS (
  SELECT unnest(parent) AS src, id AS dst, 'parent' AS kind, type AS node_type FROM n
  UNION ALL
  SELECT id, unnest(relatives), 'relative', type FROM n
)
SELECT DISTINCT src, dst, kind, node_type FROM e
