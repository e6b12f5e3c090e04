WITH active AS (
  SELECT w.id, w.name FROM workspaces w
  WHERE EXISTS (SELECT 1 FROM users u WHERE u.workspace_id = w.id AND u.identifier IS NOT NULL)
),
rel AS (
  SELECT workspace_id, list_sort(list_distinct(list(access_right || ':' || identifier))) AS ids
  FROM users WHERE identifier LIKE '%@%' AND access_right IS NOT NULL GROUP BY workspace_id
)
SELECT a.id, a.name, coalesce(rel.ids, []::VARCHAR[]) AS relatives
FROM active a LEFT JOIN rel ON rel.workspace_id = a.id
