WITH active AS (SELECT w.id FROM workspaces w WHERE EXISTS (SELECT 1 FROM users u WHERE u.workspace_id = w.id AND u.identifier IS NOT NULL)),
tl AS (
  SELECT workspace_id, dashboard_id,
    list_concat(list_sort(list_distinct(list(report_id))), list_sort(list_distinct(list(dataset_id)))) AS ids
  FROM tiles GROUP BY workspace_id, dashboard_id
),
b AS (SELECT DISTINCT d.workspace_id, d.id, d.display_name FROM dashboards d JOIN active a ON d.workspace_id = a.id)
SELECT b.workspace_id, b.id, b.display_name AS name,
  CASE WHEN len(coalesce(tl.ids, [])) > 0 THEN tl.ids ELSE [b.workspace_id] END AS parent
FROM b LEFT JOIN tl ON tl.workspace_id = b.workspace_id AND tl.dashboard_id = b.id
