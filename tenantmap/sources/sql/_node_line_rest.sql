CASE WHEN name IS NULL THEN '' WHEN regexp_matches(name, '[,"\r\n]') THEN '"' || replace(name, '"', '""') || '"' ELSE name END || ',' || CASE WHEN type IS NULL THEN '' WHEN regexp_matches(type, '[,"\r\n]') THEN '"' || replace(type, '"', '""') || '"' ELSE type END || ',' || CASE WHEN parent IS NULL THEN '' WHEN regexp_matches(parent, '[,"\r\n]') THEN '"' || replace(parent, '"', '""') || '"' ELSE parent END || ',' || CASE WHEN relatives IS NULL THEN '' WHEN regexp_matches(relatives, '[,"\r\n]') THEN '"' || replace(relatives, '"', '""') || '"' ELSE relatives END || ',' || CASE WHEN fill IS NULL THEN '' WHEN regexp_matches(fill, '[,"\r\n]') THEN '"' || replace(fill, '"', '""') || '"' ELSE fill END || ',' || CASE WHEN image IS NULL THEN '' WHEN regexp_matches(image, '[,"\r\n]') THEN '"' || replace(image, '"', '""') || '"' ELSE image END
