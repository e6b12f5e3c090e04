SELECT workspace_id, e->>'id' AS id, e->>'name' AS name, e->>'configuredBy' AS configured_by
FROM ({_counted_records}) WHERE endpoint = 'datasets'
