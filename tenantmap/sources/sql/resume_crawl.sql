WITH req AS ({_required_requests}),
p AS ({_parsed_responses}),
st AS (SELECT base, max(CAST(valid AS INTEGER)) AS any_valid,
              arg_max(status, (fetched_at, request_id)) AS last_status FROM p GROUP BY base)
SELECT req.path, req.workspace_id, CAST(st.last_status AS INTEGER) AS last_status
FROM req LEFT JOIN st ON st.base = req.path
WHERE coalesce(st.any_valid, 0) = 0
