SELECT w.id, w.name FROM workspaces w
WHERE EXISTS (SELECT 1 FROM users u WHERE u.workspace_id = w.id AND u.identifier IS NOT NULL)
