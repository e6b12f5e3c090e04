SELECT coalesce(e->>'id', e->>'objectId') AS id, e->>'name' AS name
FROM ({_counted_records}) WHERE endpoint = 'groups'
