WITH conn AS (
  {_connections}
)
SELECT DISTINCT r.id AS report_id, c.connection, c.datasource_type, 'dataset' AS via
FROM reports r JOIN conn c ON c.owner_type = 'datasets' AND c.owner_id = r.dataset_id
UNION
SELECT DISTINCT r.id, c.connection, c.datasource_type, 'dataflow'
FROM reports r JOIN upstream u ON u.dataset_id = r.dataset_id
JOIN conn c ON c.owner_type = 'dataflows' AND c.owner_id = u.dataflow_id
