-- The source catalog's schemata rows.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
)
SELECT s.* FROM info_schemata s WHERE s.catalog_name = (SELECT c FROM param)
