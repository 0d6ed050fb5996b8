-- Create statements for the target catalog and the source catalog's user schemas.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
m AS (SELECT c, t, 's3://restore-managed/' || t AS loc FROM param)
SELECT DISTINCT * FROM (
  SELECT CAST(10 AS INTEGER) AS phase, 'CATALOG' AS object_type, m.t AS object_name,
         'CREATE CATALOG ' || ('`' || replace(m.t, '`', '``') || '`') || ' MANAGED LOCATION ' || ('''' || replace(replace(m.loc, '\', '\\'), '''', '\''') || '''')
           || CASE WHEN k.comment IS NULL THEN '' ELSE ' COMMENT ' || ('''' || replace(replace(k.comment, '\', '\\'), '''', '\''') || '''') END AS statement,
         'stop' AS on_error
  FROM info_catalogs k, m WHERE k.catalog_name = m.c
  UNION ALL
  SELECT CAST(30 AS INTEGER), 'SCHEMA', m.t || '.' || s.schema_name,
         'CREATE SCHEMA ' || ('`' || replace(m.t, '`', '``') || '`') || '.' || ('`' || replace(s.schema_name, '`', '``') || '`')
           || CASE WHEN s.comment IS NULL THEN '' ELSE ' COMMENT ' || ('''' || replace(replace(s.comment, '\', '\\'), '''', '\''') || '''') END,
         'stop'
  FROM info_schemata s, m
  WHERE s.catalog_name = m.c AND s.schema_name <> 'information_schema' AND s.schema_name <> 'default'
)
