SELECT d.workspace_id, d.id AS dataset_id, d.configured_by FROM datasets d
WHERE d.configured_by IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM users u WHERE u.workspace_id = d.workspace_id AND u.identifier IS NOT NULL
    AND lower(regexp_replace(u.identifier, '^\s+|\s+$', '', 'g'))
      = lower(regexp_replace(d.configured_by, '^\s+|\s+$', '', 'g')))
