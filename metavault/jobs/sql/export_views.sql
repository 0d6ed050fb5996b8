-- The source catalog's view definitions.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
)
SELECT DISTINCT v.table_schema AS view_schema, v.table_name AS view_name, d.ddl
FROM info_views v JOIN ddl_captures d
  ON d.table_catalog = v.table_catalog AND d.table_schema = v.table_schema AND d.table_name = v.table_name
WHERE v.table_catalog = (SELECT c FROM param)
