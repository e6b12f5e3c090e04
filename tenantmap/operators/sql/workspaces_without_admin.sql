SELECT w.id AS workspace_id, w.name,
  (SELECT count(DISTINCT identifier) FROM users u WHERE u.workspace_id = w.id) AS n_members
FROM workspaces w
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.workspace_id = w.id AND u.access_right = 'Admin'
                  AND u.identifier LIKE '%@%')
