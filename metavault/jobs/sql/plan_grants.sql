-- GRANT statements replaying the source catalog's direct grants on the target.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
)
SELECT DISTINCT * FROM (
  SELECT CAST(20 AS INTEGER) AS phase, 'CATALOG' AS object_type, p.t AS object_name,
         'GRANT ' || g.privilege_type || ' ON CATALOG ' || ('`' || replace(p.t, '`', '``') || '`') || ' TO ' || ('`' || replace(g.grantee, '`', '``') || '`') AS statement,
         'stop' AS on_error
  FROM info_catalog_privileges g, param p
  WHERE g.catalog_name = p.c AND g.inherited_from = 'NONE' AND g.grantor IS DISTINCT FROM 'System user'
    AND g.privilege_type IS NOT NULL AND g.grantee IS NOT NULL
  UNION ALL
  SELECT CAST(40 AS INTEGER), 'SCHEMA', p.t || '.' || g.schema_name,
         'GRANT ' || g.privilege_type || ' ON SCHEMA ' || ('`' || replace(p.t, '`', '``') || '`') || '.' || ('`' || replace(g.schema_name, '`', '``') || '`') || ' TO ' || ('`' || replace(g.grantee, '`', '``') || '`'),
         'stop'
  FROM info_schema_privileges g, param p
  WHERE g.catalog_name = p.c AND g.inherited_from = 'NONE' AND g.grantor IS DISTINCT FROM 'System user'
    AND g.privilege_type IS DISTINCT FROM 'CREATE_VIEW'
    AND g.privilege_type IS NOT NULL AND g.grantee IS NOT NULL AND g.schema_name IS NOT NULL
  UNION ALL
  SELECT CAST(60 AS INTEGER), 'TABLE', p.t || '.' || g.table_schema || '.' || g.table_name,
         'GRANT ' || g.privilege_type || ' ON TABLE ' || ('`' || replace(p.t, '`', '``') || '`') || '.' || ('`' || replace(g.table_schema, '`', '``') || '`') || '.' || ('`' || replace(g.table_name, '`', '``') || '`')
           || ' TO ' || ('`' || replace(g.grantee, '`', '``') || '`'),
         'skip'
  FROM info_table_privileges g, param p
  WHERE g.table_catalog = p.c AND g.inherited_from = 'NONE' AND g.grantor IS DISTINCT FROM 'System user'
    AND g.privilege_type IS NOT NULL AND g.grantee IS NOT NULL AND g.table_schema IS NOT NULL AND g.table_name IS NOT NULL
)
