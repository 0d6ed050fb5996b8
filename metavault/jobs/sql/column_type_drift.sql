-- Columns of the source catalog and its replica whose data type changed.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT table_schema, table_name, column_name, data_type, min(full_data_type) AS ft FROM info_columns
      WHERE table_catalog = (SELECT c FROM param) GROUP BY ALL),
l AS (SELECT table_schema, table_name, column_name, data_type, min(full_data_type) AS ft FROM info_columns
      WHERE table_catalog = (SELECT t FROM param) GROUP BY ALL)
SELECT b.table_schema, b.table_name, b.column_name, b.data_type AS backup_type, l.data_type AS live_type,
       b.ft AS backup_full_type, l.ft AS live_full_type
FROM b JOIN l ON l.table_schema = b.table_schema AND l.table_name = b.table_name AND l.column_name = b.column_name
WHERE b.data_type IS DISTINCT FROM l.data_type
