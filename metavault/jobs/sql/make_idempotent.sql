-- Captured definitions with IF NOT EXISTS after a leading CREATE TABLE.
SELECT table_catalog, table_schema, table_name, CASE WHEN starts_with(ddl, 'CREATE TABLE ') AND NOT starts_with(ddl, 'CREATE TABLE IF NOT EXISTS ') THEN 'CREATE TABLE IF NOT EXISTS ' || substr(ddl, 14) ELSE ddl END AS ddl FROM ddl_captures
