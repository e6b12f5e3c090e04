WITH c AS (
  SELECT DISTINCT owner_type, owner_id, connection FROM ({_connections}) WHERE owner_id IS NOT NULL
), d AS (
  SELECT owner_id AS dataset, connection, NULL AS dataflow FROM c WHERE owner_type = 'datasets'
  UNION ALL
  SELECT DISTINCT u.dataset_id, c.connection, u.dataflow_id FROM c JOIN upstream u ON u.dataflow_id = c.owner_id
  WHERE c.owner_type = 'dataflows'
), r AS (
  SELECT x.id AS report, d.* FROM d JOIN (SELECT DISTINCT id, dataset_id FROM reports) x ON x.dataset_id = d.dataset
), paths AS (
  SELECT 'reports' AS target_type, report AS target_id, connection, dataflow, dataset, NULL AS report FROM r
  UNION ALL
  SELECT 'dashboards', t.dashboard_id, connection, dataflow, dataset, report
  FROM r JOIN (SELECT DISTINCT dashboard_id, report_id FROM tiles) t ON t.report_id = r.report
  UNION ALL
  SELECT 'dashboards', t.dashboard_id, connection, dataflow, dataset, NULL
  FROM d JOIN (SELECT DISTINCT dashboard_id, dataset_id FROM tiles) t ON t.dataset_id = d.dataset
), on_path AS (
  SELECT target_type, target_id, count(*) AS n,
    [{'t': 'datasources', 'n': count(connection), 'd': count(DISTINCT connection), 'o': min(connection)},
     {'t': 'dataflows', 'n': count(dataflow), 'd': count(DISTINCT dataflow), 'o': min(dataflow)},
     {'t': 'datasets', 'n': count(dataset), 'd': count(DISTINCT dataset), 'o': min(dataset)},
     {'t': 'reports', 'n': count(report), 'd': count(DISTINCT report), 'o': min(report)}] AS objects
  FROM paths WHERE target_id IS NOT NULL GROUP BY ALL
), each_type AS (SELECT target_type, target_id, n, unnest(objects) AS x FROM on_path)
SELECT target_type, target_id, x.t AS object_type, x.o AS object_id FROM each_type WHERE x.n = n AND x.d = 1
