WITH u AS (
  SELECT DISTINCT lower(regexp_replace(identifier, '^\s+|\s+$', '', 'g')) AS identity, workspace_id, access_right
  FROM users WHERE identifier LIKE '%@%'
)
SELECT identity, count(DISTINCT workspace_id) AS n_workspaces,
  count(DISTINCT workspace_id) FILTER (WHERE access_right = 'Admin') AS n_admin,
  count(DISTINCT workspace_id) FILTER (WHERE access_right = 'Member') AS n_member,
  count(DISTINCT workspace_id) FILTER (WHERE access_right = 'Contributor') AS n_contributor,
  count(DISTINCT workspace_id) FILTER (WHERE access_right = 'Viewer') AS n_viewer
FROM u GROUP BY identity
