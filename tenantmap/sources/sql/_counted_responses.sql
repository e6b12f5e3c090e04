SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM ({_parsed_responses}) WHERE valid
) WHERE rn = 1
