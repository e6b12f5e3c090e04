SELECT f.workspace_id, f.id AS dataflow_id, f.name FROM dataflows f
WHERE NOT EXISTS (SELECT 1 FROM upstream u WHERE u.dataflow_id = f.id)
