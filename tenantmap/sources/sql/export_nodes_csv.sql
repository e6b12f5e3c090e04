SELECT CAST(1 AS BIGINT) AS line_no, 'id,name,type,parent,relatives,fill,image' AS line
UNION ALL
SELECT CAST(rank + 1 AS BIGINT), CASE WHEN id IS NULL THEN '' WHEN regexp_matches(id, '[,"\r\n]') THEN '"' || replace(id, '"', '""') || '"' ELSE id END || ',' || {_node_line_rest}
FROM ({_flat_nodes})
