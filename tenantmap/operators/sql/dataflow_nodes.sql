WITH active AS (SELECT w.id FROM workspaces w WHERE EXISTS (SELECT 1 FROM users u WHERE u.workspace_id = w.id AND u.identifier IS NOT NULL))
SELECT DISTINCT f.workspace_id, f.id, f.name, [f.workspace_id] AS parent
FROM dataflows f JOIN active a ON f.workspace_id = a.id
