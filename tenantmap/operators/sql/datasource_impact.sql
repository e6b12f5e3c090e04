WITH conn AS (
  SELECT owner_type, owner_id, '{' || array_to_string(list_transform(list_sort(json_keys(connection_details::JSON)), lambda k:
       to_json(k) || ':' || CASE WHEN json_type(connection_details::JSON -> k) = 'OBJECT' THEN
         '{' || array_to_string(list_transform(list_sort(json_keys(connection_details::JSON -> k)), lambda k2:
            to_json(k2) || ':' || ((connection_details::JSON -> k) -> k2)::VARCHAR), ',') || '}'
       ELSE (connection_details::JSON -> k)::VARCHAR END), ',') || '}' AS connection
  FROM datasources WHERE connection_details IS NOT NULL
),
dep_ds AS (
  SELECT connection, owner_id AS dataset_id FROM conn WHERE owner_type = 'datasets'
  UNION
  SELECT c.connection, u.dataset_id FROM conn c JOIN upstream u ON u.dataflow_id = c.owner_id
  WHERE c.owner_type = 'dataflows'
),
dep_rep AS (
  SELECT DISTINCT d.connection, r.id AS report_id, r.workspace_id
  FROM dep_ds d JOIN reports r ON r.dataset_id = d.dataset_id
),
dep_dash AS (
  SELECT DISTINCT r.connection, t.dashboard_id FROM dep_rep r JOIN tiles t ON t.report_id = r.report_id
  UNION
  SELECT DISTINCT d.connection, t.dashboard_id FROM dep_ds d JOIN tiles t ON t.dataset_id = d.dataset_id
)
SELECT c.connection,
  (SELECT count(DISTINCT dataset_id) FROM dep_ds d WHERE d.connection = c.connection) AS n_datasets,
  (SELECT count(DISTINCT report_id) FROM dep_rep r WHERE r.connection = c.connection) AS n_reports,
  (SELECT count(DISTINCT dashboard_id) FROM dep_dash b WHERE b.connection = c.connection) AS n_dashboards,
  (SELECT count(DISTINCT workspace_id) FROM dep_rep r WHERE r.connection = c.connection) AS n_workspaces
FROM (SELECT DISTINCT connection FROM conn) c
