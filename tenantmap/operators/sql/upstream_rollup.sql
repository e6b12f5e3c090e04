SELECT workspace_id, dataset_id,
  list_sort(list_distinct(list(dataflow_id))) AS dataflow_ids,
  list_sort(list_distinct(list(dataflow_workspace_id))) AS dataflow_workspace_ids
FROM upstream GROUP BY workspace_id, dataset_id
