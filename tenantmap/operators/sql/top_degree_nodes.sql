WITH n AS ({build_nodes}),
e AS (
  SELECT DISTINCT src, dst, kind FROM (
    SELECT unnest(parent) AS src, id AS dst, 'parent' AS kind FROM n
    UNION ALL
    SELECT id, unnest(relatives), 'relative' FROM n)
),
ends AS (
  SELECT src AS node_id FROM e
  UNION ALL SELECT dst FROM e WHERE dst <> src
),
d AS (SELECT node_id, count(*) AS degree FROM ends GROUP BY node_id)
SELECT CAST(rank AS INTEGER) AS rank, node_id, degree FROM (
  SELECT row_number() OVER (ORDER BY degree DESC, node_id) AS rank, node_id, degree FROM d)
WHERE rank <= 100
