SELECT CAST(line_no AS BIGINT) AS line_no, section, line FROM (VALUES
  (1, 'directive', '## Lineage of the BI tenant, one row per node.'),
  (2, 'directive', '# label: %name%<br><font color="#555555">%type%</font>'),
  (3, 'directive', '# style: shape=label;image=%image%;imageWidth=28;imageHeight=28;fillColor=%fill%;rounded=1;whiteSpace=wrap;html=1;'),
  (4, 'directive', '# namespace: lineage-'),
  (5, 'directive', '# connect: {"from": "parent", "to": "id", "invert": true, "style": "endArrow=classic;html=1;"}'),
  (6, 'directive', '# connect: {"from": "relatives", "to": "id", "style": "dashed=1;endArrow=open;html=1;"}'),
  (7, 'directive', '# ignore: fill,image'),
  (8, 'directive', '# width: auto'),
  (9, 'directive', '# height: auto'),
  (10, 'directive', '# padding: 12'),
  (11, 'directive', '# nodespacing: 40'),
  (12, 'directive', '# levelspacing: 80'),
  (13, 'directive', '# edgespacing: 30'),
  (14, 'directive', '# layout: verticaltree'),
  (15, 'header', 'id,name,type,parent,relatives,fill,image')) t(line_no, section, line)
UNION ALL
SELECT CAST(rank + 15 AS BIGINT), 'node', '"' || replace(coalesce(id, ''), '"', '""') || '"' || ',' || {_node_line_rest}
FROM ({_flat_nodes})
