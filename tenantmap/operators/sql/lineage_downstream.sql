WITH ds AS (
  SELECT DISTINCT u.dataflow_id, u.dataset_id FROM upstream u
  WHERE u.dataflow_id IN (SELECT id FROM dataflows) AND u.dataset_id IS NOT NULL
),
rep AS (
  SELECT DISTINCT ds.dataflow_id, r.id AS report_id FROM ds JOIN reports r ON r.dataset_id = ds.dataset_id
),
dash AS (
  SELECT dataflow_id, dashboard_id, min(depth) AS depth FROM (
    SELECT ds.dataflow_id, t.dashboard_id, 2 AS depth FROM ds JOIN tiles t ON t.dataset_id = ds.dataset_id
    UNION ALL
    SELECT rep.dataflow_id, t.dashboard_id, 3 FROM rep JOIN tiles t ON t.report_id = rep.report_id
  ) GROUP BY dataflow_id, dashboard_id
)
SELECT dataflow_id, dataset_id AS node_id, 'datasets' AS node_type, 1 AS depth FROM ds
UNION ALL SELECT dataflow_id, report_id, 'reports', 2 FROM rep
UNION ALL SELECT dataflow_id, dashboard_id, 'dashboards', CAST(depth AS INTEGER) FROM dash
