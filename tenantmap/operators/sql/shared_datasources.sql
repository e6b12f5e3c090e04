WITH conn AS (
  SELECT workspace_id, owner_type, owner_id, '{' || array_to_string(list_transform(list_sort(json_keys(connection_details::JSON)), lambda k:
       to_json(k) || ':' || CASE WHEN json_type(connection_details::JSON -> k) = 'OBJECT' THEN
         '{' || array_to_string(list_transform(list_sort(json_keys(connection_details::JSON -> k)), lambda k2:
            to_json(k2) || ':' || ((connection_details::JSON -> k) -> k2)::VARCHAR), ',') || '}'
       ELSE (connection_details::JSON -> k)::VARCHAR END), ',') || '}' AS connection
  FROM datasources WHERE connection_details IS NOT NULL
)
SELECT connection, count(DISTINCT workspace_id) AS n_workspaces,
  count(DISTINCT owner_id) FILTER (WHERE owner_type = 'dataflows') AS n_dataflows,
  count(DISTINCT owner_id) FILTER (WHERE owner_type = 'datasets') AS n_datasets
FROM conn GROUP BY connection HAVING count(DISTINCT workspace_id) >= 2
