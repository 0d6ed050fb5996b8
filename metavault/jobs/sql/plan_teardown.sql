-- Ordered drop statements for the source catalog.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
tc AS (SELECT * FROM info_tables WHERE table_catalog = (SELECT c FROM param))
SELECT CAST(1 AS INTEGER) AS phase, 'TABLE' AS object_type,
       (SELECT c FROM param) || '.' || table_schema || '.' || table_name AS object_name,
       'DROP TABLE IF EXISTS ' || ('`' || replace((SELECT c FROM param), '`', '``') || '`') || '.' || ('`' || replace(table_schema, '`', '``') || '`') || '.' || ('`' || replace(table_name, '`', '``') || '`') AS statement,
       'skip' AS on_error, coalesce(bool_or(table_type = 'MANAGED'), false) AS deletes_data
FROM tc
WHERE table_schema <> 'information_schema' AND table_type IS DISTINCT FROM 'VIEW'
GROUP BY table_schema, table_name
UNION ALL
SELECT 2, 'SCHEMA', (SELECT c FROM param) || '.' || s.schema_name,
       'DROP SCHEMA IF EXISTS ' || ('`' || replace((SELECT c FROM param), '`', '``') || '`') || '.' || ('`' || replace(s.schema_name, '`', '``') || '`') || ' CASCADE', 'stop',
       EXISTS (SELECT 1 FROM tc WHERE tc.table_schema = s.schema_name AND tc.table_type = 'MANAGED')
FROM (SELECT DISTINCT schema_name FROM info_schemata
      WHERE catalog_name = (SELECT c FROM param) AND schema_name <> 'information_schema') s
UNION ALL
SELECT 3, 'CATALOG', (SELECT c FROM param), 'DROP CATALOG ' || ('`' || replace((SELECT c FROM param), '`', '``') || '`'), 'stop',
       coalesce((SELECT bool_or(table_type = 'MANAGED') FROM tc), false)
