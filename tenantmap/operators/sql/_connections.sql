SELECT owner_type, owner_id, datasource_type, '{' || array_to_string(list_transform(list_sort(json_keys(connection_details::JSON)), lambda k:
     to_json(k) || ':' || CASE WHEN json_type(connection_details::JSON -> k) = 'OBJECT' THEN
       '{' || array_to_string(list_transform(list_sort(json_keys(connection_details::JSON -> k)), lambda k2:
          to_json(k2) || ':' || ((connection_details::JSON -> k) -> k2)::VARCHAR), ',') || '}'
     ELSE (connection_details::JSON -> k)::VARCHAR END), ',') || '}' AS connection
FROM datasources WHERE connection_details IS NOT NULL
