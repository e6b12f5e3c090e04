SELECT d.workspace_id, d.id AS dataset_id, d.name FROM datasets d
WHERE NOT EXISTS (SELECT 1 FROM reports r WHERE r.dataset_id = d.id)
  AND NOT EXISTS (SELECT 1 FROM tiles t WHERE t.dataset_id = d.id)
