-- One verdict per relation between the source catalog's backup and its replica.
SELECT * FROM (
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT coalesce(catalog_owner, 'None') AS catalog_owner FROM info_catalogs WHERE catalog_name = (SELECT c FROM param)),
l AS (SELECT coalesce(catalog_owner, 'None') AS catalog_owner FROM info_catalogs WHERE catalog_name = (SELECT t FROM param)),
u AS (SELECT *, 1 AS nb, 0 AS nl FROM b UNION ALL SELECT *, 0 AS nb, 1 AS nl FROM l),
g AS (SELECT catalog_owner, sum(nb) AS nb, sum(nl) AS nl FROM u GROUP BY ALL),
tot AS (SELECT CAST(coalesce(sum(nb), 0) AS BIGINT) AS backup_rows,
         CAST(coalesce(sum(nl), 0) AS BIGINT) AS live_rows,
         CAST(coalesce(sum(greatest(nb - nl, 0)), 0) AS BIGINT) AS missing_rows,
         CAST(coalesce(sum(greatest(nl - nb, 0)), 0) AS BIGINT) AS extra_rows FROM g)
SELECT 'catalogs' AS relation, backup_rows, live_rows, missing_rows, extra_rows,
       backup_rows = live_rows AS counts_match, missing_rows = 0 AND extra_rows = 0 AS content_match
FROM tot)
UNION ALL
SELECT * FROM (
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT coalesce(schema_name, 'None') AS schema_name, coalesce(schema_owner, 'None') AS schema_owner FROM info_schemata WHERE catalog_name = (SELECT c FROM param)),
l AS (SELECT coalesce(schema_name, 'None') AS schema_name, coalesce(schema_owner, 'None') AS schema_owner FROM info_schemata WHERE catalog_name = (SELECT t FROM param)),
u AS (SELECT *, 1 AS nb, 0 AS nl FROM b UNION ALL SELECT *, 0 AS nb, 1 AS nl FROM l),
g AS (SELECT schema_name, schema_owner, sum(nb) AS nb, sum(nl) AS nl FROM u GROUP BY ALL),
tot AS (SELECT CAST(coalesce(sum(nb), 0) AS BIGINT) AS backup_rows,
         CAST(coalesce(sum(nl), 0) AS BIGINT) AS live_rows,
         CAST(coalesce(sum(greatest(nb - nl, 0)), 0) AS BIGINT) AS missing_rows,
         CAST(coalesce(sum(greatest(nl - nb, 0)), 0) AS BIGINT) AS extra_rows FROM g)
SELECT 'schemata' AS relation, backup_rows, live_rows, missing_rows, extra_rows,
       backup_rows = live_rows AS counts_match, missing_rows = 0 AND extra_rows = 0 AS content_match
FROM tot)
UNION ALL
SELECT * FROM (
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT coalesce(grantee, 'None') AS grantee, coalesce(privilege_type, 'None') AS privilege_type, coalesce(is_grantable, 'None') AS is_grantable, coalesce(inherited_from, 'None') AS inherited_from FROM info_catalog_privileges WHERE catalog_name = (SELECT c FROM param)),
l AS (SELECT coalesce(grantee, 'None') AS grantee, coalesce(privilege_type, 'None') AS privilege_type, coalesce(is_grantable, 'None') AS is_grantable, coalesce(inherited_from, 'None') AS inherited_from FROM info_catalog_privileges WHERE catalog_name = (SELECT t FROM param)),
u AS (SELECT *, 1 AS nb, 0 AS nl FROM b UNION ALL SELECT *, 0 AS nb, 1 AS nl FROM l),
g AS (SELECT grantee, privilege_type, is_grantable, inherited_from, sum(nb) AS nb, sum(nl) AS nl FROM u GROUP BY ALL),
tot AS (SELECT CAST(coalesce(sum(nb), 0) AS BIGINT) AS backup_rows,
         CAST(coalesce(sum(nl), 0) AS BIGINT) AS live_rows,
         CAST(coalesce(sum(greatest(nb - nl, 0)), 0) AS BIGINT) AS missing_rows,
         CAST(coalesce(sum(greatest(nl - nb, 0)), 0) AS BIGINT) AS extra_rows FROM g)
SELECT 'catalog_privileges' AS relation, backup_rows, live_rows, missing_rows, extra_rows,
       backup_rows = live_rows AS counts_match, missing_rows = 0 AND extra_rows = 0 AS content_match
FROM tot)
UNION ALL
SELECT * FROM (
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT coalesce(grantee, 'None') AS grantee, coalesce(schema_name, 'None') AS schema_name, coalesce(privilege_type, 'None') AS privilege_type, coalesce(is_grantable, 'None') AS is_grantable, coalesce(inherited_from, 'None') AS inherited_from FROM info_schema_privileges WHERE catalog_name = (SELECT c FROM param)),
l AS (SELECT coalesce(grantee, 'None') AS grantee, coalesce(schema_name, 'None') AS schema_name, coalesce(privilege_type, 'None') AS privilege_type, coalesce(is_grantable, 'None') AS is_grantable, coalesce(inherited_from, 'None') AS inherited_from FROM info_schema_privileges WHERE catalog_name = (SELECT t FROM param)),
u AS (SELECT *, 1 AS nb, 0 AS nl FROM b UNION ALL SELECT *, 0 AS nb, 1 AS nl FROM l),
g AS (SELECT grantee, schema_name, privilege_type, is_grantable, inherited_from, sum(nb) AS nb, sum(nl) AS nl FROM u GROUP BY ALL),
tot AS (SELECT CAST(coalesce(sum(nb), 0) AS BIGINT) AS backup_rows,
         CAST(coalesce(sum(nl), 0) AS BIGINT) AS live_rows,
         CAST(coalesce(sum(greatest(nb - nl, 0)), 0) AS BIGINT) AS missing_rows,
         CAST(coalesce(sum(greatest(nl - nb, 0)), 0) AS BIGINT) AS extra_rows FROM g)
SELECT 'schema_privileges' AS relation, backup_rows, live_rows, missing_rows, extra_rows,
       backup_rows = live_rows AS counts_match, missing_rows = 0 AND extra_rows = 0 AS content_match
FROM tot)
UNION ALL
SELECT * FROM (
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT coalesce(grantee, 'None') AS grantee, coalesce(table_schema, 'None') AS table_schema, coalesce(table_name, 'None') AS table_name, coalesce(privilege_type, 'None') AS privilege_type, coalesce(is_grantable, 'None') AS is_grantable, coalesce(inherited_from, 'None') AS inherited_from FROM info_table_privileges WHERE table_catalog = (SELECT c FROM param)),
l AS (SELECT coalesce(grantee, 'None') AS grantee, coalesce(table_schema, 'None') AS table_schema, coalesce(table_name, 'None') AS table_name, coalesce(privilege_type, 'None') AS privilege_type, coalesce(is_grantable, 'None') AS is_grantable, coalesce(inherited_from, 'None') AS inherited_from FROM info_table_privileges WHERE table_catalog = (SELECT t FROM param)),
u AS (SELECT *, 1 AS nb, 0 AS nl FROM b UNION ALL SELECT *, 0 AS nb, 1 AS nl FROM l),
g AS (SELECT grantee, table_schema, table_name, privilege_type, is_grantable, inherited_from, sum(nb) AS nb, sum(nl) AS nl FROM u GROUP BY ALL),
tot AS (SELECT CAST(coalesce(sum(nb), 0) AS BIGINT) AS backup_rows,
         CAST(coalesce(sum(nl), 0) AS BIGINT) AS live_rows,
         CAST(coalesce(sum(greatest(nb - nl, 0)), 0) AS BIGINT) AS missing_rows,
         CAST(coalesce(sum(greatest(nl - nb, 0)), 0) AS BIGINT) AS extra_rows FROM g)
SELECT 'table_privileges' AS relation, backup_rows, live_rows, missing_rows, extra_rows,
       backup_rows = live_rows AS counts_match, missing_rows = 0 AND extra_rows = 0 AS content_match
FROM tot)
UNION ALL
SELECT * FROM (
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT coalesce(table_schema, 'None') AS table_schema, coalesce(table_name, 'None') AS table_name, coalesce(view_definition, 'None') AS view_definition, coalesce(is_updatable, 'None') AS is_updatable FROM info_views WHERE table_catalog = (SELECT c FROM param)),
l AS (SELECT coalesce(table_schema, 'None') AS table_schema, coalesce(table_name, 'None') AS table_name, coalesce(view_definition, 'None') AS view_definition, coalesce(is_updatable, 'None') AS is_updatable FROM info_views WHERE table_catalog = (SELECT t FROM param) AND coalesce(table_schema, 'None') <> 'information_schema'),
u AS (SELECT *, 1 AS nb, 0 AS nl FROM b UNION ALL SELECT *, 0 AS nb, 1 AS nl FROM l),
g AS (SELECT table_schema, table_name, view_definition, is_updatable, sum(nb) AS nb, sum(nl) AS nl FROM u GROUP BY ALL),
tot AS (SELECT CAST(coalesce(sum(nb), 0) AS BIGINT) AS backup_rows,
         CAST(coalesce(sum(nl), 0) AS BIGINT) AS live_rows,
         CAST(coalesce(sum(greatest(nb - nl, 0)), 0) AS BIGINT) AS missing_rows,
         CAST(coalesce(sum(greatest(nl - nb, 0)), 0) AS BIGINT) AS extra_rows FROM g)
SELECT 'views' AS relation, backup_rows, live_rows, missing_rows, extra_rows,
       backup_rows = live_rows AS counts_match, missing_rows = 0 AND extra_rows = 0 AS content_match
FROM tot)
UNION ALL
SELECT * FROM (
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT coalesce(table_schema, 'None') AS table_schema, coalesce(table_name, 'None') AS table_name, coalesce(table_owner, 'None') AS table_owner, coalesce(data_source_format, 'None') AS data_source_format FROM info_tables WHERE table_catalog = (SELECT c FROM param) AND NOT EXISTS (SELECT 1 FROM info_views v WHERE v.table_catalog = (SELECT c FROM param)
        AND coalesce(v.table_schema, 'None') = coalesce(info_tables.table_schema, 'None')
        AND coalesce(v.table_name, 'None') = coalesce(info_tables.table_name, 'None'))),
l AS (SELECT coalesce(table_schema, 'None') AS table_schema, coalesce(table_name, 'None') AS table_name, coalesce(table_owner, 'None') AS table_owner, coalesce(data_source_format, 'None') AS data_source_format FROM info_tables WHERE table_catalog = (SELECT t FROM param) AND coalesce(table_schema, 'None') <> 'information_schema'),
u AS (SELECT *, 1 AS nb, 0 AS nl FROM b UNION ALL SELECT *, 0 AS nb, 1 AS nl FROM l),
g AS (SELECT table_schema, table_name, table_owner, data_source_format, sum(nb) AS nb, sum(nl) AS nl FROM u GROUP BY ALL),
tot AS (SELECT CAST(coalesce(sum(nb), 0) AS BIGINT) AS backup_rows,
         CAST(coalesce(sum(nl), 0) AS BIGINT) AS live_rows,
         CAST(coalesce(sum(greatest(nb - nl, 0)), 0) AS BIGINT) AS missing_rows,
         CAST(coalesce(sum(greatest(nl - nb, 0)), 0) AS BIGINT) AS extra_rows FROM g)
SELECT 'tables' AS relation, backup_rows, live_rows, missing_rows, extra_rows,
       backup_rows = live_rows AS counts_match, missing_rows = 0 AND extra_rows = 0 AS content_match
FROM tot)
UNION ALL
SELECT * FROM (
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
loc AS (
  SELECT table_catalog, table_schema, table_name,
         min({'p': -CAST(pos AS BIGINT), 'm': data_type IS NULL, 'd': data_type}).d AS location
  FROM describe_output
  WHERE col_name = 'Location' AND pos IS NOT NULL
  GROUP BY table_catalog, table_schema, table_name
),
cap AS (
  SELECT table_catalog, table_schema, table_name,
         CASE WHEN min(ddl) <> max(ddl) THEN error('conflicting captured definitions') ELSE min(ddl) END AS captured_ddl
  FROM ddl_captures
  GROUP BY table_catalog, table_schema, table_name
),
marked AS (
  SELECT t.*, l.location, c.captured_ddl,
         coalesce(t.table_type = 'EXTERNAL' AND t.data_source_format IS NOT NULL
                  AND t.data_source_format <> 'UNITY_CATALOG', false) AS cand,
         (l.location IS NOT NULL AND c.captured_ddl IS NOT NULL) AS got
  FROM info_tables t
  LEFT JOIN loc l ON l.table_catalog = t.table_catalog AND l.table_schema = t.table_schema AND l.table_name = t.table_name
  LEFT JOIN cap c ON c.table_catalog = t.table_catalog AND c.table_schema = t.table_schema AND c.table_name = t.table_name
),
enriched AS (
  SELECT table_catalog, table_schema, table_name, table_type, is_insertable_into, table_owner, comment,
         created, created_by, last_altered, last_altered_by, data_source_format,
         CASE WHEN cand AND got THEN location WHEN cand THEN 'ERROR' ELSE storage_sub_directory END AS storage_sub_directory,
         CASE WHEN cand AND got THEN captured_ddl WHEN cand THEN NULL ELSE 'None' END AS ddl
  FROM marked
),
failures AS (
  SELECT table_catalog, table_schema, table_name, data_source_format, storage_sub_directory, ddl
  FROM enriched
  WHERE table_type = 'EXTERNAL' AND storage_sub_directory = 'ERROR'
),
b AS (SELECT coalesce(table_schema, 'None') AS table_schema, coalesce(table_name, 'None') AS table_name, coalesce(column_name, 'None') AS column_name, coalesce(data_type, 'None') AS data_type, coalesce(is_nullable, 'None') AS is_nullable, partition_index FROM info_columns WHERE table_catalog = (SELECT c FROM param) AND NOT EXISTS (SELECT 1 FROM info_views v WHERE v.table_catalog = (SELECT c FROM param)
        AND coalesce(v.table_schema, 'None') = coalesce(info_columns.table_schema, 'None')
        AND coalesce(v.table_name, 'None') = coalesce(info_columns.table_name, 'None'))
      AND NOT EXISTS (SELECT 1 FROM failures f WHERE f.table_catalog = (SELECT c FROM param)
        AND f.table_schema = coalesce(info_columns.table_schema, 'None')
        AND f.table_name = coalesce(info_columns.table_name, 'None'))),
l AS (SELECT coalesce(table_schema, 'None') AS table_schema, coalesce(table_name, 'None') AS table_name, coalesce(column_name, 'None') AS column_name, coalesce(data_type, 'None') AS data_type, coalesce(is_nullable, 'None') AS is_nullable, partition_index FROM info_columns WHERE table_catalog = (SELECT t FROM param) AND coalesce(table_schema, 'None') <> 'information_schema'),
u AS (SELECT *, 1 AS nb, 0 AS nl FROM b UNION ALL SELECT *, 0 AS nb, 1 AS nl FROM l),
g AS (SELECT table_schema, table_name, column_name, data_type, is_nullable, partition_index, sum(nb) AS nb, sum(nl) AS nl FROM u GROUP BY ALL),
tot AS (SELECT CAST(coalesce(sum(nb), 0) AS BIGINT) AS backup_rows,
         CAST(coalesce(sum(nl), 0) AS BIGINT) AS live_rows,
         CAST(coalesce(sum(greatest(nb - nl, 0)), 0) AS BIGINT) AS missing_rows,
         CAST(coalesce(sum(greatest(nl - nb, 0)), 0) AS BIGINT) AS extra_rows FROM g)
SELECT 'columns' AS relation, backup_rows, live_rows, missing_rows, extra_rows,
       backup_rows = live_rows AS counts_match, missing_rows = 0 AND extra_rows = 0 AS content_match
FROM tot)
