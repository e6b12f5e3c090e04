WITH wanted AS (
  SELECT 'groups/' || workspace_id || '/dataflows/' || id || '/datasources' AS base FROM dataflows WHERE id IS NOT NULL
  UNION SELECT 'groups/' || workspace_id || '/datasets/' || id || '/datasources' FROM datasets WHERE id IS NOT NULL
  UNION SELECT 'groups/' || workspace_id || '/dashboards/' || id || '/tiles' FROM dashboards WHERE id IS NOT NULL
)
SELECT request_id, path, status, CAST(fetched_at AS TIMESTAMP) AS fetched_at, body FROM responses
WHERE regexp_replace(path, '\?.*$', '') IN (SELECT base FROM wanted)
