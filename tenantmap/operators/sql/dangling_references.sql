SELECT DISTINCT * FROM (
  SELECT 'report_dataset' AS kind, workspace_id, id AS source_id, dataset_id AS target_id FROM reports
  WHERE dataset_id IS NOT NULL AND dataset_id NOT IN (SELECT id FROM datasets WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'tile_report', workspace_id, dashboard_id, report_id FROM tiles
  WHERE report_id IS NOT NULL AND report_id NOT IN (SELECT id FROM reports WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'tile_dataset', workspace_id, dashboard_id, dataset_id FROM tiles
  WHERE dataset_id IS NOT NULL AND dataset_id NOT IN (SELECT id FROM datasets WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'upstream_dataflow', workspace_id, dataset_id, dataflow_id FROM upstream
  WHERE dataflow_id IS NOT NULL AND dataflow_id NOT IN (SELECT id FROM dataflows WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'upstream_dataset', workspace_id, dataset_id, dataset_id FROM upstream
  WHERE dataset_id IS NOT NULL AND dataset_id NOT IN (SELECT id FROM datasets WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'datasource_owner', workspace_id, owner_id, owner_id FROM datasources
  WHERE owner_id IS NOT NULL AND (
    (owner_type = 'dataflows' AND owner_id NOT IN (SELECT id FROM dataflows WHERE id IS NOT NULL))
    OR (owner_type = 'datasets' AND owner_id NOT IN (SELECT id FROM datasets WHERE id IS NOT NULL)))
)
