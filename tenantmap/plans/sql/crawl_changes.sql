WITH c AS ({_complete_counted}),
recs AS (
  SELECT endpoint, workspace_id, unnest(CAST(json_extract(body, '$.value') AS JSON[])) AS e FROM c
  WHERE endpoint IN ('groups', 'dataflows', 'datasets', 'reports', 'dashboards')
),
new_rows AS (
  SELECT 'workspaces' AS entity, NULL::VARCHAR AS workspace_id, coalesce(e->>'id', e->>'objectId') AS id,
         e->>'name' AS f1, NULL::VARCHAR AS f2 FROM recs WHERE endpoint = 'groups'
  UNION ALL SELECT 'dataflows', workspace_id, coalesce(e->>'objectId', e->>'id'), e->>'name', NULL
  FROM recs WHERE endpoint = 'dataflows'
  UNION ALL SELECT 'datasets', workspace_id, e->>'id', e->>'name', e->>'configuredBy' FROM recs WHERE endpoint = 'datasets'
  UNION ALL SELECT 'reports', workspace_id, e->>'id', e->>'name', e->>'datasetId' FROM recs WHERE endpoint = 'reports'
  UNION ALL SELECT 'dashboards', workspace_id, e->>'id', e->>'displayName', NULL FROM recs WHERE endpoint = 'dashboards'
),
scopes AS (SELECT DISTINCT endpoint, workspace_id FROM c),
old_rows AS (
  SELECT 'workspaces' AS entity, NULL::VARCHAR AS workspace_id, id, name AS f1, NULL::VARCHAR AS f2 FROM workspaces
  WHERE EXISTS (SELECT 1 FROM c WHERE endpoint = 'groups')
  UNION ALL SELECT 'dataflows', workspace_id, id, name, NULL FROM dataflows
  WHERE workspace_id IN (SELECT workspace_id FROM scopes WHERE endpoint = 'dataflows')
  UNION ALL SELECT 'datasets', workspace_id, id, name, configured_by FROM datasets
  WHERE workspace_id IN (SELECT workspace_id FROM scopes WHERE endpoint = 'datasets')
  UNION ALL SELECT 'reports', workspace_id, id, name, dataset_id FROM reports
  WHERE workspace_id IN (SELECT workspace_id FROM scopes WHERE endpoint = 'reports')
  UNION ALL SELECT 'dashboards', workspace_id, id, display_name, NULL FROM dashboards
  WHERE workspace_id IN (SELECT workspace_id FROM scopes WHERE endpoint = 'dashboards')
),
o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entity, workspace_id, id
        ORDER BY f1 DESC NULLS LAST, f2 DESC NULLS LAST) AS rn FROM old_rows) WHERE rn = 1),
n AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entity, workspace_id, id
        ORDER BY f1 DESC NULLS LAST, f2 DESC NULLS LAST) AS rn FROM new_rows) WHERE rn = 1),
j AS (
  SELECT coalesce(o.entity, n.entity) AS entity, coalesce(o.id, n.id) AS id, o.entity IS NOT NULL AS in_old,
    n.entity IS NOT NULL AS in_new, o.f1 AS o1, n.f1 AS n1, o.f2 AS o2, n.f2 AS n2
  FROM o FULL OUTER JOIN n ON o.entity = n.entity AND o.workspace_id IS NOT DISTINCT FROM n.workspace_id
    AND o.id IS NOT DISTINCT FROM n.id
)
SELECT entity, id, 'added' AS change, NULL::VARCHAR AS field, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM j WHERE NOT in_old
UNION ALL SELECT entity, id, 'removed', NULL, NULL, NULL FROM j WHERE NOT in_new
UNION ALL SELECT entity, id, 'changed', CASE WHEN entity = 'dashboards' THEN 'display_name' ELSE 'name' END, o1, n1
FROM j WHERE in_old AND in_new AND o1 IS DISTINCT FROM n1
UNION ALL SELECT entity, id, 'changed', CASE WHEN entity = 'datasets' THEN 'configured_by' ELSE 'dataset_id' END, o2, n2
FROM j WHERE in_old AND in_new AND entity IN ('datasets', 'reports') AND o2 IS DISTINCT FROM n2
