-- Captured definitions cut at the first line starting with the word TBLPROPERTIES.
SELECT table_catalog, table_schema, table_name, regexp_replace(ddl, '(?m)^TBLPROPERTIES(?:[^A-Za-z0-9_][\s\S]*|\z)', '') AS ddl FROM ddl_captures
