-- Direct table grants of the source catalog on tables its restore does not recreate.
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
restorable AS (
  SELECT table_catalog, table_schema, table_name, table_owner, data_source_format, storage_sub_directory, ddl
  FROM enriched
  WHERE table_schema <> 'information_schema' AND table_type = 'EXTERNAL'
    AND storage_sub_directory IS NOT NULL AND storage_sub_directory <> 'ERROR'
),
planned AS (
  SELECT table_catalog, table_schema, table_name, min(ddl) AS ddl, min(table_owner) AS table_owner
  FROM restorable
  WHERE table_catalog = (SELECT c FROM param) AND ddl IS NOT NULL AND ddl <> 'None'
  GROUP BY table_catalog, table_schema, table_name
),
g AS (SELECT DISTINCT table_schema, table_name, grantee, privilege_type FROM info_table_privileges
      WHERE table_catalog = (SELECT c FROM param) AND inherited_from = 'NONE' AND grantor IS DISTINCT FROM 'System user'),
k AS (SELECT table_schema, table_name, bool_or(table_type = 'VIEW') AS v,
             bool_or(table_type <> 'VIEW' AND table_type <> 'EXTERNAL') AS o
      FROM info_tables WHERE table_catalog = (SELECT c FROM param) GROUP BY ALL)
SELECT g.table_schema, g.table_name, g.grantee, g.privilege_type,
       CASE WHEN k.v THEN 'view' WHEN k.o THEN 'not_external' ELSE 'not_captured' END AS reason
FROM g LEFT JOIN k ON k.table_schema = g.table_schema AND k.table_name = g.table_name
WHERE NOT EXISTS (SELECT 1 FROM planned p WHERE p.table_schema = g.table_schema AND p.table_name = g.table_name)
