SELECT workspace_id, coalesce(e->>'objectId', e->>'id') AS id, e->>'name' AS name
FROM ({_counted_records}) WHERE endpoint = 'dataflows'
