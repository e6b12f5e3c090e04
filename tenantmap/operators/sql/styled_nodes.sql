WITH n AS ({build_nodes})
SELECT n.id, n.name, n.type, n.parent, n.relatives, s.fill, s.image
FROM n LEFT JOIN node_styles s ON s.type = n.type
