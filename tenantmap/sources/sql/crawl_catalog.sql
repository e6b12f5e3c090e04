WITH first(base) AS (
  SELECT DISTINCT 'groups/' || w.id || '/' || c.c FROM workspaces w
  CROSS JOIN (VALUES ('users'), ('dataflows'), ('datasets'), ('reports'), ('dashboards')) c(c)
  WHERE w.id IS NOT NULL
),
r1 AS (SELECT * FROM ({_parsed_responses}) WHERE base IN (SELECT base FROM first)),
el AS (SELECT endpoint, workspace_id, unnest(CAST(json_extract(CASE WHEN valid THEN body END, '$.value') AS JSON[])) AS e
       FROM r1 WHERE valid),
second(base) AS (
  SELECT 'groups/' || workspace_id || '/dataflows/' || coalesce(e->>'objectId', e->>'id') || '/datasources'
  FROM el WHERE endpoint = 'dataflows' AND coalesce(e->>'objectId', e->>'id') IS NOT NULL
  UNION SELECT 'groups/' || workspace_id || '/datasets/' || (e->>'id') || '/datasources'
  FROM el WHERE endpoint = 'datasets' AND e->>'id' IS NOT NULL
  UNION SELECT 'groups/' || workspace_id || '/dashboards/' || (e->>'id') || '/tiles'
  FROM el WHERE endpoint = 'dashboards' AND e->>'id' IS NOT NULL
  UNION SELECT 'groups/' || workspace_id || '/datasets/upstreamdataflows'
  FROM el WHERE endpoint = 'datasets' AND e->>'id' IS NOT NULL
)
SELECT request_id, path, status, CAST(fetched_at AS TIMESTAMP) AS fetched_at, body FROM responses
WHERE regexp_replace(path, '\?.*$', '') IN (SELECT base FROM first)
UNION ALL
SELECT request_id, path, status, CAST(fetched_at AS TIMESTAMP) AS fetched_at, body FROM responses
WHERE regexp_replace(path, '\?.*$', '') IN (SELECT base FROM second)
