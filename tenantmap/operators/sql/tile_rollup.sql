SELECT workspace_id, dashboard_id,
  list_sort(list_distinct(list(report_id))) AS report_ids,
  list_sort(list_distinct(list(dataset_id))) AS dataset_ids
FROM tiles GROUP BY workspace_id, dashboard_id
