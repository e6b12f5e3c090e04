WITH RECURSIVE l AS (SELECT DISTINCT unnest(parent) AS s, id AS d FROM ({build_nodes}) n),
reach(s, d) AS (SELECT s, d FROM l UNION SELECT reach.s, l.d FROM reach JOIN l ON l.s = reach.d),
c AS (SELECT a.s AS v, min(a.d) AS c FROM reach a JOIN reach b ON a.s = b.d AND a.d = b.s GROUP BY a.s)
SELECT c AS cycle_id, v AS node_id, count(*) OVER (PARTITION BY c) AS size FROM c
