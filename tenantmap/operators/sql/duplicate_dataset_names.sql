WITH k AS (
  SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key, workspace_id, id FROM datasets
)
SELECT name_key, count(DISTINCT id) AS n_datasets, count(DISTINCT workspace_id) AS n_workspaces,
  list_sort(list_distinct(list(id))) AS dataset_ids
FROM k WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY name_key HAVING count(DISTINCT workspace_id) >= 2
