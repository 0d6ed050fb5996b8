-- Schemas other than information_schema and default.
SELECT catalog_name, schema_name, schema_owner, comment FROM info_schemata
WHERE schema_name <> 'information_schema' AND schema_name <> 'default'
