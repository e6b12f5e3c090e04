SELECT workspace_id, e->>'datasetObjectId' AS dataset_id, e->>'dataflowObjectId' AS dataflow_id,
  e->>'workspaceObjectId' AS dataflow_workspace_id
FROM ({_counted_records}) WHERE endpoint = 'upstream'
