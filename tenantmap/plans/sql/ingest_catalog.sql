WITH p AS ({_parsed_responses}),
tp AS (
  SELECT CASE endpoint WHEN 'groups' THEN 'workspaces' WHEN 'dataflow_datasources' THEN 'datasources'
           WHEN 'dataset_datasources' THEN 'datasources' ELSE endpoint END AS table_name, path,
         max(CAST(valid AS INTEGER)) AS ok
  FROM p WHERE endpoint IS NOT NULL GROUP BY ALL
),
recs AS (
  SELECT CASE endpoint WHEN 'groups' THEN 'workspaces' WHEN 'dataflow_datasources' THEN 'datasources'
           WHEN 'dataset_datasources' THEN 'datasources' ELSE endpoint END AS table_name, count(*) AS n
  FROM ({_counted_records}) GROUP BY ALL
),
t(table_name) AS (VALUES ('workspaces'), ('users'), ('dataflows'), ('datasets'), ('upstream'),
                         ('datasources'), ('reports'), ('dashboards'), ('tiles'))
SELECT t.table_name, CAST(coalesce(recs.n, 0) AS BIGINT) AS rows_written,
  CAST(coalesce((SELECT sum(ok) FROM tp WHERE tp.table_name = t.table_name), 0) AS BIGINT) AS paths_loaded,
  CAST(coalesce((SELECT sum(1 - ok) FROM tp WHERE tp.table_name = t.table_name), 0) AS BIGINT) AS paths_failed
FROM t LEFT JOIN recs ON recs.table_name = t.table_name
