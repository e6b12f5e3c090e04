SELECT request_id, path, status, fetched_at, body, base,
  CASE WHEN base = 'groups' THEN 'groups'
       WHEN regexp_matches(base, '^groups/[^/]+/users$') THEN 'users'
       WHEN regexp_matches(base, '^groups/[^/]+/dataflows$') THEN 'dataflows'
       WHEN regexp_matches(base, '^groups/[^/]+/datasets$') THEN 'datasets'
       WHEN regexp_matches(base, '^groups/[^/]+/reports$') THEN 'reports'
       WHEN regexp_matches(base, '^groups/[^/]+/dashboards$') THEN 'dashboards'
       WHEN regexp_matches(base, '^groups/[^/]+/datasets/upstreamdataflows$') THEN 'upstream'
       WHEN regexp_matches(base, '^groups/[^/]+/dataflows/[^/]+/datasources$') THEN 'dataflow_datasources'
       WHEN regexp_matches(base, '^groups/[^/]+/datasets/[^/]+/datasources$') THEN 'dataset_datasources'
       WHEN regexp_matches(base, '^groups/[^/]+/dashboards/[^/]+/tiles$') THEN 'tiles'
  END AS endpoint,
  CASE WHEN base <> 'groups' AND regexp_matches(base, '^groups/[^/]+') THEN regexp_extract(base, '^groups/([^/]+)', 1) END AS workspace_id,
  CASE WHEN regexp_matches(base, '^groups/[^/]+/(dataflows|datasets)/[^/]+/datasources$')
         OR regexp_matches(base, '^groups/[^/]+/dashboards/[^/]+/tiles$')
       THEN regexp_extract(base, '^groups/[^/]+/[^/]+/([^/]+)/', 1) END AS parent_id,
  coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.value') = 'ARRAY' END, false) AS valid
FROM (SELECT *, regexp_replace(path, '\?.*$', '') AS base FROM responses)
