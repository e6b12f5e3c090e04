WITH l AS ({cross_workspace_links})
SELECT from_workspace, to_workspace, kind, count(DISTINCT from_id) AS n_items, count(DISTINCT to_id) AS n_targets
FROM l GROUP BY from_workspace, to_workspace, kind
