SELECT w.id AS workspace_id, c.category
FROM workspaces w CROSS JOIN (VALUES ('users'), ('dataflows'), ('datasets'), ('reports'), ('dashboards')) c(category)
WHERE NOT EXISTS (
  SELECT 1 FROM (
    SELECT workspace_id, 'users' AS category FROM users
    UNION ALL SELECT workspace_id, 'dataflows' FROM dataflows
    UNION ALL SELECT workspace_id, 'datasets' FROM datasets
    UNION ALL SELECT workspace_id, 'reports' FROM reports
    UNION ALL SELECT workspace_id, 'dashboards' FROM dashboards
  ) p WHERE p.workspace_id = w.id AND p.category = c.category)
