WITH active AS (
  SELECT w.id, w.name FROM workspaces w
  WHERE EXISTS (SELECT 1 FROM users u WHERE u.workspace_id = w.id AND u.identifier IS NOT NULL)
),
members AS (
  SELECT DISTINCT u.workspace_id, u.access_right || ':' || u.identifier AS id, u.display_name AS name
  FROM users u JOIN active a ON u.workspace_id = a.id
  WHERE u.identifier LIKE '%@%' AND u.access_right IS NOT NULL
),
conn AS (
  SELECT d.workspace_id, d.owner_type, d.owner_id, d.datasource_type,
    '{' || array_to_string(list_transform(list_sort(json_keys(d.connection_details::JSON)), lambda k:
       to_json(k) || ':' || CASE WHEN json_type(d.connection_details::JSON -> k) = 'OBJECT' THEN
         '{' || array_to_string(list_transform(list_sort(json_keys(d.connection_details::JSON -> k)), lambda k2:
            to_json(k2) || ':' || ((d.connection_details::JSON -> k) -> k2)::VARCHAR), ',') || '}'
       ELSE (d.connection_details::JSON -> k)::VARCHAR END), ',') || '}' AS cid
  FROM datasources d JOIN active a ON d.workspace_id = a.id
  WHERE d.datasource_type IS NOT NULL AND d.connection_details IS NOT NULL
),
up AS (
  SELECT workspace_id, dataset_id,
    list_sort(list_distinct(list(dataflow_id))) AS flows,
    list_sort(list_distinct(list(dataflow_workspace_id))) AS fws
  FROM upstream GROUP BY workspace_id, dataset_id
),
tl AS (
  SELECT workspace_id, dashboard_id,
    list_sort(list_distinct(list(report_id))) AS reps,
    list_sort(list_distinct(list(dataset_id))) AS dss
  FROM tiles GROUP BY workspace_id, dashboard_id
),
rel AS (
  SELECT workspace_id, list_sort(list_distinct(list(id))) AS ids FROM members GROUP BY workspace_id
),
nodes AS (
  SELECT a.id, a.name, 'workspaces' AS type, []::VARCHAR[] AS parent,
         coalesce(rel.ids, []::VARCHAR[]) AS relatives
  FROM active a LEFT JOIN rel ON rel.workspace_id = a.id
  UNION ALL
  SELECT id, name, 'users', []::VARCHAR[], []::VARCHAR[] FROM members
  UNION ALL
  SELECT f.id, f.name, 'dataflows', [f.workspace_id], []::VARCHAR[]
  FROM dataflows f JOIN active a ON f.workspace_id = a.id
  UNION ALL
  SELECT cid, datasource_type, owner_type || '_datasources', list_sort(list_distinct(list(owner_id))), []::VARCHAR[]
  FROM conn GROUP BY workspace_id, owner_type, cid, datasource_type
  UNION ALL
  SELECT d.id, d.name, 'datasets',
         CASE WHEN len(coalesce(up.fws, [])) > 0 THEN up.fws ELSE [d.workspace_id] END,
         list_concat(CASE WHEN d.configured_by IS NOT NULL THEN [d.configured_by] ELSE []::VARCHAR[] END,
                     coalesce(up.flows, []::VARCHAR[]))
  FROM datasets d JOIN active a ON d.workspace_id = a.id
  LEFT JOIN up ON up.workspace_id = d.workspace_id AND up.dataset_id = d.id
  UNION ALL
  SELECT r.id, r.name, 'reports',
         CASE WHEN r.dataset_id IS NULL THEN [r.workspace_id] ELSE [r.workspace_id, r.dataset_id] END, []::VARCHAR[]
  FROM reports r JOIN active a ON r.workspace_id = a.id
  UNION ALL
  SELECT b.id, b.display_name, 'dashboards',
         CASE WHEN len(list_concat(coalesce(tl.reps, []::VARCHAR[]), coalesce(tl.dss, []::VARCHAR[]))) > 0
              THEN list_concat(coalesce(tl.reps, []::VARCHAR[]), coalesce(tl.dss, []::VARCHAR[]))
              ELSE [b.workspace_id] END,
         []::VARCHAR[]
  FROM dashboards b JOIN active a ON b.workspace_id = a.id
  LEFT JOIN tl ON tl.workspace_id = b.workspace_id AND tl.dashboard_id = b.id
)
SELECT DISTINCT id, name, type, parent, relatives FROM nodes
