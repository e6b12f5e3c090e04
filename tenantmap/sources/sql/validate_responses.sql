WITH p AS ({_parsed_responses}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY CASE WHEN valid THEN 0 ELSE 1 END,
                                fetched_at DESC, request_id DESC) AS pos FROM p
)
SELECT request_id, path, endpoint, workspace_id,
  CASE WHEN status <> 200 THEN 'http_error' WHEN NOT valid THEN 'malformed'
       WHEN pos > 1 THEN 'superseded' ELSE 'ok' END AS verdict,
  CASE WHEN valid THEN CAST(json_array_length(CASE WHEN valid THEN body END, '$.value') AS INTEGER) END AS n_records
FROM r
