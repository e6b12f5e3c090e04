WITH k AS ({clean_snapshots}),
t AS (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS seq FROM (SELECT DISTINCT snapshot_ts FROM k)),
links AS (
  SELECT DISTINCT seq, src, dst, kind FROM (
    SELECT snapshot_ts, unnest(string_split(parent, ',')) AS src, id AS dst, 'parent' AS kind FROM k
    UNION ALL
    SELECT snapshot_ts, id, unnest(string_split(relatives, ',')), 'relative' FROM k
  ) JOIN t USING (snapshot_ts) WHERE src <> '' AND dst <> ''
),
edges AS (
  SELECT *, lag(seq) OVER w IS DISTINCT FROM seq - 1 AS starts, lead(seq) OVER w IS DISTINCT FROM seq + 1 AS ends
  FROM links WINDOW w AS (PARTITION BY src, dst, kind ORDER BY seq)
),
spans AS (
  SELECT src, dst, kind, seq AS place,
    max(CASE WHEN starts THEN seq END) OVER (w ROWS UNBOUNDED PRECEDING) AS first,
    min(CASE WHEN ends THEN seq END) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS last
  FROM edges WINDOW w AS (PARTITION BY src, dst, kind ORDER BY seq)
),
asked AS (
  SELECT as_of, (SELECT max(seq) FROM t WHERE snapshot_ts <= as_of) AS place
  FROM (SELECT make_timestamp(2026, 11, unnest([2, 9, 16, 23, 30]), 12, 0, 0) AS as_of)
)
SELECT as_of, src, dst, kind, f.snapshot_ts AS valid_from, e.snapshot_ts AS valid_to
FROM asked JOIN spans USING (place) JOIN t f ON f.seq = first LEFT JOIN t e ON e.seq = last + 1
