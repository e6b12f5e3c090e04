WITH RECURSIVE n AS ({build_nodes}),
l AS (SELECT DISTINCT unnest(parent) AS s, id AS d FROM n),
v AS (SELECT id AS v FROM n WHERE id IS NOT NULL UNION SELECT s FROM l UNION SELECT d FROM l),
indeg AS (SELECT d, count(*) AS k FROM l GROUP BY d),
res(v, depth) USING KEY (v) AS (
  SELECT v, 0 FROM v WHERE v NOT IN (SELECT d FROM l)
  UNION
  SELECT l.d, max(r.depth) + 1 FROM l JOIN recurring.res r ON r.v = l.s
  WHERE l.d IN (SELECT l2.d FROM l l2 JOIN res w ON w.v = l2.s)
    AND l.d NOT IN (SELECT x.v FROM recurring.res x)
  GROUP BY l.d HAVING count(*) = (SELECT k FROM indeg WHERE indeg.d = l.d)
)
SELECT v.v AS node_id, CAST(res.depth AS INTEGER) AS depth FROM v LEFT JOIN res ON res.v = v.v
