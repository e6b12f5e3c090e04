WITH t AS (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS seq
           FROM (SELECT DISTINCT snapshot_ts FROM snapshots)),
pres AS (
  SELECT DISTINCT CASE WHEN length(s.id) >= 2 AND starts_with(s.id, '"') AND ends_with(s.id, '"')
                  THEN substr(s.id, 2, length(s.id) - 2) ELSE s.id END AS id, t.seq, t.snapshot_ts
  FROM snapshots s JOIN t ON t.snapshot_ts = s.snapshot_ts
),
g AS (SELECT id, seq, snapshot_ts, seq - lag(seq) OVER (PARTITION BY id ORDER BY seq) - 1 AS gap FROM pres)
SELECT id, CAST(min(snapshot_ts) AS TIMESTAMP) AS first_seen, CAST(max(snapshot_ts) AS TIMESTAMP) AS last_seen,
  CAST(coalesce(sum(gap), 0) AS INTEGER) AS n_missing, CAST(count(*) FILTER (WHERE gap > 0) AS INTEGER) AS n_returns
FROM g GROUP BY id HAVING coalesce(sum(gap), 0) > 0
