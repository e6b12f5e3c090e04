WITH f AS (
  SELECT regexp_extract(path, '[^/]*$') AS name, coalesce(content, '') AS content FROM export_files
), e AS (
  SELECT try_strptime(name, '%Y-%m-%d %H:%M.csv') AS ts,
    list_transform(string_split(regexp_extract(content, '^[^\r\n]*'), ','), lambda c: trim(c, '"')) AS columns
  FROM f
  WHERE regexp_full_match(name, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\.csv')
    AND (length(content) - length(replace(content, '"', ''))) % 2 = 0
), x AS (
  SELECT ts, list_distinct(flatten(list(columns))) AS columns FROM e
  WHERE ts IS NOT NULL AND list_contains(columns, 'id') GROUP BY ts
), p AS (
  SELECT lag(ts) OVER w AS old_ts, ts AS new_ts, lag(columns) OVER w AS old_columns, columns AS new_columns
  FROM x WINDOW w AS (ORDER BY ts)
), c AS (
  SELECT old_ts, new_ts, unnest(list_filter(new_columns, lambda c: NOT list_contains(old_columns, c))) AS column_name, 'added' AS change
  FROM p WHERE old_ts IS NOT NULL
  UNION ALL
  SELECT old_ts, new_ts, unnest(list_filter(old_columns, lambda c: NOT list_contains(new_columns, c))), 'removed'
  FROM p WHERE old_ts IS NOT NULL
)
SELECT * FROM c WHERE column_name <> ''
