WITH o AS (SELECT workspace_id, valid, body FROM ({_complete_counted}) WHERE endpoint = 'users'),
n AS (
  WITH responses AS (SELECT * FROM later_responses)
  SELECT workspace_id, valid, body FROM ({_complete_counted}) WHERE endpoint = 'users'
),
m AS (
  SELECT workspace_id, 0 AS side, unnest(CAST(json_extract(CASE WHEN valid THEN body END, '$.value') AS JSON[])) AS e FROM o
  UNION ALL SELECT workspace_id, 1, unnest(CAST(json_extract(CASE WHEN valid THEN body END, '$.value') AS JSON[])) FROM n
),
p AS (
  SELECT workspace_id, lower(regexp_replace(e->>'identifier', '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS person, side,
    e->>'groupUserAccessRight' AS r
  FROM m WHERE workspace_id IN (SELECT workspace_id FROM o) AND workspace_id IN (SELECT workspace_id FROM n)
),
g AS (
  SELECT workspace_id, person, min(side) AS first, max(side) AS last,
    list_sort(coalesce(list(DISTINCT r) FILTER (side = 0 AND r IS NOT NULL), [])) AS old_roles,
    list_sort(coalesce(list(DISTINCT r) FILTER (side = 1 AND r IS NOT NULL), [])) AS new_roles
  FROM p WHERE person <> '' GROUP BY workspace_id, person
)
SELECT workspace_id, person, CASE WHEN first = 1 THEN 'granted' WHEN last = 0 THEN 'revoked' ELSE 'changed' END AS change, old_roles, new_roles
FROM g WHERE first = last OR old_roles <> new_roles
