WITH active AS (SELECT w.id FROM workspaces w WHERE EXISTS (SELECT 1 FROM users u WHERE u.workspace_id = w.id AND u.identifier IS NOT NULL))
SELECT DISTINCT r.workspace_id, r.id, r.name,
  CASE WHEN r.dataset_id IS NULL THEN [r.workspace_id] ELSE [r.workspace_id, r.dataset_id] END AS parent
FROM reports r JOIN active a ON r.workspace_id = a.id
