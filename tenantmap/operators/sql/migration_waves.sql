WITH RECURSIVE o AS (
  SELECT 'd' AS k, id, workspace_id AS w FROM datasets UNION SELECT 'f', id, workspace_id FROM dataflows
  UNION SELECT 'r', id, workspace_id FROM reports
),
r AS (
  SELECT workspace_id AS w, 'd' AS k, dataset_id AS id FROM reports UNION SELECT workspace_id, 'f', dataflow_id FROM upstream
  UNION SELECT workspace_id, 'd', dataset_id FROM tiles UNION SELECT workspace_id, 'r', report_id FROM tiles
),
n AS (
  SELECT DISTINCT r.w AS a, o.w AS b FROM r JOIN o USING (k, id)
  WHERE r.w <> o.w AND r.w IN (SELECT id FROM workspaces) AND o.w IN (SELECT id FROM workspaces)
),
reach(a, b) AS (SELECT a, b FROM n UNION SELECT reach.a, n.b FROM reach JOIN n ON n.a = reach.b),
g AS (
  SELECT w.id AS w, least(w.id, min(x.b)) AS g
  FROM (SELECT DISTINCT id FROM workspaces) w
  LEFT JOIN (SELECT p.a, p.b FROM reach p JOIN reach q ON p.a = q.b AND p.b = q.a) x ON x.a = w.id
  GROUP BY w.id
),
l AS (SELECT DISTINCT ga.g AS a, gb.g AS b FROM n JOIN g ga ON ga.w = n.a JOIN g gb ON gb.w = n.b WHERE ga.g <> gb.g),
d(g, wave) AS (SELECT DISTINCT g, 1 FROM g UNION SELECT l.a, d.wave + 1 FROM d JOIN l ON l.b = d.g)
SELECT g.w AS workspace_id, g.g AS group_id, count(*) OVER (PARTITION BY g.g) AS group_size, m.wave
FROM g JOIN (SELECT g, max(wave) AS wave FROM d GROUP BY g) m ON m.g = g.g
