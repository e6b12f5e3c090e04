SELECT workspace_id, e->>'id' AS id, e->>'name' AS name, e->>'datasetId' AS dataset_id
FROM ({_counted_records}) WHERE endpoint = 'reports'
