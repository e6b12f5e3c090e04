WITH n AS ({build_nodes}),
e AS (
  SELECT DISTINCT src, dst, kind, node_type FROM (
    SELECT unnest(parent) AS src, id AS dst, 'parent' AS kind, type AS node_type FROM n
    UNION ALL
    SELECT id, unnest(relatives), 'relative', type FROM n)
)
SELECT src, dst, kind, node_type,
  EXISTS (SELECT 1 FROM n WHERE n.id = CASE WHEN e.kind = 'parent' THEN e.src ELSE e.dst END) AS resolved
FROM e
