-- Captured definitions without their LOCATION lines.
SELECT table_catalog, table_schema, table_name, regexp_replace(ddl, '(?m)^LOCATION ''[^\n]*\n?', '', 'g') AS ddl FROM ddl_captures
