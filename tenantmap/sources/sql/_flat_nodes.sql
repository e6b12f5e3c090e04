SELECT id, name, type,
  CASE WHEN len(parent) > 0 THEN array_to_string(parent, ',') END AS parent,
  CASE WHEN len(relatives) > 0 THEN array_to_string(relatives, ',') END AS relatives, fill, image,
  row_number() OVER (ORDER BY type NULLS FIRST, id NULLS FIRST, name NULLS FIRST,
    CASE WHEN len(parent) > 0 THEN array_to_string(parent, ',') END NULLS FIRST,
    CASE WHEN len(relatives) > 0 THEN array_to_string(relatives, ',') END NULLS FIRST) AS rank
FROM ({styled_nodes})
