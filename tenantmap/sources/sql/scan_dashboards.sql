SELECT workspace_id, e->>'id' AS id, e->>'displayName' AS display_name
FROM ({_counted_records}) WHERE endpoint = 'dashboards'
