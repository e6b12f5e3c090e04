SELECT workspace_id, e->>'identifier' AS identifier, e->>'groupUserAccessRight' AS access_right,
  e->>'displayName' AS display_name
FROM ({_counted_records}) WHERE endpoint = 'users'
