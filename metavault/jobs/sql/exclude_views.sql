-- Columns rows not belonging to any view (matched on schema and name).
SELECT c.* FROM info_columns c
WHERE NOT EXISTS (SELECT 1 FROM info_views v WHERE v.table_schema = c.table_schema AND v.table_name = c.table_name)
