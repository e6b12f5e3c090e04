SELECT w.id AS workspace_id, w.name,
  (SELECT count(DISTINCT identifier) FROM users u WHERE u.workspace_id = w.id) AS n_members,
  (SELECT count(DISTINCT id) FROM dataflows x WHERE x.workspace_id = w.id) AS n_dataflows,
  (SELECT count(DISTINCT id) FROM datasets x WHERE x.workspace_id = w.id) AS n_datasets,
  (SELECT count(DISTINCT id) FROM reports x WHERE x.workspace_id = w.id) AS n_reports,
  (SELECT count(DISTINCT id) FROM dashboards x WHERE x.workspace_id = w.id) AS n_dashboards,
  (SELECT count(*) FROM tiles x WHERE x.workspace_id = w.id) AS n_tiles,
  EXISTS (SELECT 1 FROM users u WHERE u.workspace_id = w.id AND u.identifier IS NOT NULL) AS is_active
FROM workspaces w
