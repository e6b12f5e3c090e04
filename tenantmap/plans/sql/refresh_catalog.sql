WITH c AS ({_complete_counted}),
applied AS (
  SELECT CASE endpoint WHEN 'groups' THEN 'workspaces' WHEN 'dataflow_datasources' THEN 'datasources'
           WHEN 'dataset_datasources' THEN 'datasources' ELSE endpoint END AS table_name,
    base, workspace_id, parent_id,
    CASE WHEN endpoint = 'dataflow_datasources' THEN 'dataflows' WHEN endpoint = 'dataset_datasources' THEN 'datasets' END
      AS owner_type,
    json_array_length(body, '$.value') AS n
  FROM c WHERE endpoint IS NOT NULL
),
t(table_name) AS (VALUES ('workspaces'), ('users'), ('dataflows'), ('datasets'), ('upstream'),
                         ('datasources'), ('reports'), ('dashboards'), ('tiles')),
before AS (
  SELECT 'workspaces' AS table_name, count(*) AS n FROM workspaces
  UNION ALL SELECT 'users', count(*) FROM users UNION ALL SELECT 'dataflows', count(*) FROM dataflows
  UNION ALL SELECT 'datasets', count(*) FROM datasets UNION ALL SELECT 'upstream', count(*) FROM upstream
  UNION ALL SELECT 'datasources', count(*) FROM datasources UNION ALL SELECT 'reports', count(*) FROM reports
  UNION ALL SELECT 'dashboards', count(*) FROM dashboards UNION ALL SELECT 'tiles', count(*) FROM tiles
),
kept AS (
  SELECT 'workspaces' AS table_name, count(*) AS n FROM workspaces
  WHERE NOT EXISTS (SELECT 1 FROM applied a WHERE a.table_name = 'workspaces')
  UNION ALL SELECT 'users', count(*) FROM users x
  WHERE x.workspace_id NOT IN (SELECT workspace_id FROM applied WHERE table_name = 'users')
  UNION ALL SELECT 'dataflows', count(*) FROM dataflows x
  WHERE x.workspace_id NOT IN (SELECT workspace_id FROM applied WHERE table_name = 'dataflows')
  UNION ALL SELECT 'datasets', count(*) FROM datasets x
  WHERE x.workspace_id NOT IN (SELECT workspace_id FROM applied WHERE table_name = 'datasets')
  UNION ALL SELECT 'upstream', count(*) FROM upstream x
  WHERE x.workspace_id NOT IN (SELECT workspace_id FROM applied WHERE table_name = 'upstream')
  UNION ALL SELECT 'reports', count(*) FROM reports x
  WHERE x.workspace_id NOT IN (SELECT workspace_id FROM applied WHERE table_name = 'reports')
  UNION ALL SELECT 'dashboards', count(*) FROM dashboards x
  WHERE x.workspace_id NOT IN (SELECT workspace_id FROM applied WHERE table_name = 'dashboards')
  UNION ALL SELECT 'datasources', count(*) FROM datasources x
  WHERE NOT EXISTS (SELECT 1 FROM applied a WHERE a.table_name = 'datasources' AND a.workspace_id = x.workspace_id
                    AND a.owner_type = x.owner_type AND a.parent_id = x.owner_id)
  UNION ALL SELECT 'tiles', count(*) FROM tiles x
  WHERE NOT EXISTS (SELECT 1 FROM applied a WHERE a.table_name = 'tiles' AND a.workspace_id = x.workspace_id
                    AND a.parent_id = x.dashboard_id)
)
SELECT t.table_name, CAST(b.n AS BIGINT) AS rows_before,
  CAST(k.n + coalesce((SELECT sum(n) FROM applied a WHERE a.table_name = t.table_name), 0) AS BIGINT) AS rows_after,
  CAST((SELECT count(DISTINCT base) FROM applied a WHERE a.table_name = t.table_name) AS BIGINT) AS lists_replaced
FROM t JOIN before b ON b.table_name = t.table_name JOIN kept k ON k.table_name = t.table_name
