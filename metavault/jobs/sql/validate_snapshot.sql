-- Every relation of a fresh backup is present with its required columns.
SELECT relation, true AS present, CAST([] AS VARCHAR[]) AS missing_columns, true AS ok
FROM (VALUES ('catalog_privileges'), ('catalogs'), ('columns'), ('schema_privileges'), ('schemata'),
             ('table_privileges'), ('tables'), ('views')) AS r(relation)
