WITH RECURSIVE n AS ({build_nodes}),
e AS (SELECT unnest(parent) AS s, id AS d FROM n UNION ALL SELECT id, unnest(relatives) FROM n),
u AS (SELECT s, d FROM e WHERE s <> d UNION SELECT d, s FROM e WHERE s <> d),
v AS (SELECT id AS v FROM n WHERE id IS NOT NULL UNION SELECT s FROM u),
lab(v, c) USING KEY (v) AS (
  SELECT v, v FROM v
  UNION
  SELECT u.d, min(lab.c) FROM lab JOIN u ON u.s = lab.v GROUP BY u.d
  HAVING min(lab.c) < (SELECT r.c FROM recurring.lab r WHERE r.v = u.d)
)
SELECT v AS node_id, c AS component_id, count(*) OVER (PARTITION BY c) AS size FROM lab
