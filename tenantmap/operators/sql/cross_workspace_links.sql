SELECT DISTINCT * FROM (
  SELECT 'report_dataset' AS kind, r.id AS from_id, r.workspace_id AS from_workspace,
         r.dataset_id AS to_id, d.workspace_id AS to_workspace
  FROM reports r JOIN datasets d ON d.id = r.dataset_id
  WHERE d.workspace_id <> r.workspace_id
  UNION ALL
  SELECT 'dataset_dataflow', dataset_id, workspace_id, dataflow_id, dataflow_workspace_id
  FROM upstream WHERE dataflow_workspace_id IS NOT NULL AND dataflow_workspace_id <> workspace_id
)
