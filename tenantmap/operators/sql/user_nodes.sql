WITH active AS (SELECT w.id FROM workspaces w WHERE EXISTS (SELECT 1 FROM users u WHERE u.workspace_id = w.id AND u.identifier IS NOT NULL))
SELECT DISTINCT u.workspace_id, u.access_right || ':' || u.identifier AS id, u.display_name AS name
FROM users u JOIN active a ON u.workspace_id = a.id
WHERE u.identifier LIKE '%@%' AND u.access_right IS NOT NULL
