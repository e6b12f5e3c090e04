SELECT * FROM ({_counted_responses}) c
WHERE c.base IN (
  SELECT base FROM (SELECT base, path, max(CAST(valid AS INTEGER)) AS ok FROM ({_parsed_responses}) GROUP BY base, path)
  GROUP BY base HAVING min(ok) = 1)
