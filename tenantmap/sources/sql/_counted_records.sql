SELECT path, base, endpoint, workspace_id, parent_id, unnest(CAST(json_extract(CASE WHEN valid THEN body END, '$.value') AS JSON[])) AS e
FROM ({_counted_responses})
