-- Privileges on tables of both a catalog and its replica that only one of them gives, with the widest level that does.
WITH sides AS (
  SELECT DISTINCT left(table_catalog, length(table_catalog) - 3) AS c, s.replica, left(table_catalog, length(table_catalog) - 3) || CASE WHEN s.replica THEN '_dr' ELSE '' END AS catalog
  FROM info_tables, (VALUES (true), (false)) s(replica) WHERE table_catalog LIKE '%\_dr' ESCAPE '\'
),
objects AS (
  SELECT c, table_schema, table_name FROM info_tables JOIN sides ON table_catalog = catalog
  WHERE table_schema <> 'information_schema' GROUP BY ALL HAVING count(DISTINCT replica) = 2
),
held AS (
  SELECT o.*, s.replica, 1 AS level, g.grantee, g.privilege_type FROM objects o JOIN sides s USING (c)
  JOIN info_catalog_privileges g ON g.catalog_name = s.catalog WHERE g.inherited_from = 'NONE'
  UNION ALL
  SELECT o.*, s.replica, 2, g.grantee, g.privilege_type FROM objects o JOIN sides s USING (c)
  JOIN info_schema_privileges g ON g.catalog_name = s.catalog AND g.schema_name = o.table_schema WHERE g.inherited_from = 'NONE'
  UNION ALL
  SELECT o.*, s.replica, 3, g.grantee, g.privilege_type FROM objects o JOIN sides s USING (c)
  JOIN info_table_privileges g ON g.table_catalog = s.catalog AND g.table_schema = o.table_schema AND g.table_name = o.table_name
  WHERE g.inherited_from = 'NONE'
)
SELECT c AS table_catalog, table_schema, table_name, grantee, privilege_type,
       CASE WHEN bool_or(replica) THEN 'gained' ELSE 'lost' END AS change,
       ['CATALOG', 'SCHEMA', 'TABLE'][min(level)] AS granted_on
FROM held GROUP BY c, table_schema, table_name, grantee, privilege_type HAVING count(DISTINCT replica) = 1
