SELECT workspace_id, parent_id AS dashboard_id, e->>'reportId' AS report_id, e->>'datasetId' AS dataset_id
FROM ({_counted_records}) WHERE endpoint = 'tiles'
