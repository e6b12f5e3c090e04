WITH p AS ({_parsed_responses}),
el AS (
  SELECT endpoint, workspace_id, unnest(CAST(json_extract(CASE WHEN valid THEN body END, '$.value') AS JSON[])) AS e FROM p WHERE valid
),
ws AS (SELECT DISTINCT coalesce(e->>'id', e->>'objectId') AS w FROM el WHERE endpoint = 'groups')
SELECT DISTINCT path, workspace_id FROM (
  SELECT 'groups/' || w || '/' || c AS path, w AS workspace_id
  FROM ws CROSS JOIN (VALUES ('users'), ('dataflows'), ('datasets'), ('reports'), ('dashboards')) t(c)
  WHERE w IS NOT NULL
  UNION ALL
  SELECT 'groups/' || workspace_id || '/dataflows/' || coalesce(e->>'objectId', e->>'id') || '/datasources', workspace_id
  FROM el WHERE endpoint = 'dataflows' AND coalesce(e->>'objectId', e->>'id') IS NOT NULL
  UNION ALL
  SELECT 'groups/' || workspace_id || '/datasets/' || (e->>'id') || '/datasources', workspace_id
  FROM el WHERE endpoint = 'datasets' AND e->>'id' IS NOT NULL
  UNION ALL
  SELECT 'groups/' || workspace_id || '/dashboards/' || (e->>'id') || '/tiles', workspace_id
  FROM el WHERE endpoint = 'dashboards' AND e->>'id' IS NOT NULL
  UNION ALL
  SELECT 'groups/' || workspace_id || '/datasets/upstreamdataflows', workspace_id
  FROM el WHERE endpoint = 'datasets' AND e->>'id' IS NOT NULL
)
