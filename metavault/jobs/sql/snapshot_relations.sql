-- Rows written per copied relation of the source catalog.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
)
SELECT 'catalog_privileges' AS relation, CAST(count(*) AS BIGINT) AS rows FROM info_catalog_privileges WHERE catalog_name = (SELECT c FROM param)
UNION ALL SELECT 'columns', CAST(count(*) AS BIGINT) FROM info_columns WHERE table_catalog = (SELECT c FROM param)
UNION ALL SELECT 'schema_privileges', CAST(count(*) AS BIGINT) FROM info_schema_privileges WHERE catalog_name = (SELECT c FROM param)
UNION ALL SELECT 'table_privileges', CAST(count(*) AS BIGINT) FROM info_table_privileges WHERE table_catalog = (SELECT c FROM param)
