WITH active AS (SELECT w.id FROM workspaces w WHERE EXISTS (SELECT 1 FROM users u WHERE u.workspace_id = w.id AND u.identifier IS NOT NULL)),
up AS (
  SELECT workspace_id, dataset_id,
    list_sort(list_distinct(list(dataflow_id))) AS flows,
    list_sort(list_distinct(list(dataflow_workspace_id))) AS fws
  FROM upstream GROUP BY workspace_id, dataset_id
),
ds AS (SELECT DISTINCT d.workspace_id, d.id, d.name, d.configured_by FROM datasets d JOIN active a ON d.workspace_id = a.id)
SELECT d.workspace_id, d.id, d.name,
  CASE WHEN len(coalesce(up.fws, [])) > 0 THEN up.fws ELSE [d.workspace_id] END AS parent,
  list_concat(CASE WHEN d.configured_by IS NOT NULL THEN [d.configured_by] ELSE []::VARCHAR[] END,
              coalesce(up.flows, []::VARCHAR[])) AS relatives
FROM ds d LEFT JOIN up ON up.workspace_id = d.workspace_id AND up.dataset_id = d.id
