-- The views relation with each view's captured definition, 'None' when missing.
WITH cap AS (
  SELECT table_catalog, table_schema, table_name,
         CASE WHEN min(ddl) <> max(ddl) THEN error('conflicting captured definitions') ELSE min(ddl) END AS captured_ddl
  FROM ddl_captures GROUP BY table_catalog, table_schema, table_name
)
SELECT v.*, coalesce(c.captured_ddl, 'None') AS ddl
FROM info_views v
LEFT JOIN cap c ON c.table_catalog = v.table_catalog AND c.table_schema = v.table_schema AND c.table_name = v.table_name
