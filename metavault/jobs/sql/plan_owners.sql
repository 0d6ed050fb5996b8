-- Set-owner statements for the target catalog, its user schemas and its restored tables.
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
)
SELECT DISTINCT * FROM (
  SELECT CAST(11 AS INTEGER) AS phase, 'CATALOG' AS object_type, p.t AS object_name,
         'ALTER CATALOG ' || ('`' || replace(p.t, '`', '``') || '`') || ' SET OWNER TO ' || ('`' || replace(k.catalog_owner, '`', '``') || '`') AS statement, 'stop' AS on_error
  FROM info_catalogs k, param p WHERE k.catalog_name = p.c AND k.catalog_owner IS NOT NULL
  UNION ALL
  SELECT CAST(31 AS INTEGER), 'SCHEMA', p.t || '.' || s.schema_name,
         'ALTER SCHEMA ' || ('`' || replace(p.t, '`', '``') || '`') || '.' || ('`' || replace(s.schema_name, '`', '``') || '`') || ' SET OWNER TO ' || ('`' || replace(s.schema_owner, '`', '``') || '`'), 'stop'
  FROM info_schemata s, param p
  WHERE s.catalog_name = p.c AND s.schema_name <> 'information_schema' AND s.schema_name <> 'default' AND s.schema_owner IS NOT NULL
  UNION ALL
  SELECT CAST(70 AS INTEGER), 'TABLE', p.t || '.' || r.table_schema || '.' || r.table_name,
         'ALTER TABLE ' || ('`' || replace(p.t, '`', '``') || '`') || '.' || ('`' || replace(r.table_schema, '`', '``') || '`') || '.' || ('`' || replace(r.table_name, '`', '``') || '`') || ' SET OWNER TO ' || ('`' || replace(r.table_owner, '`', '``') || '`'),
         'skip'
  FROM restorable r, param p
  WHERE r.table_catalog = p.c AND r.ddl IS NOT NULL AND r.ddl <> 'None' AND r.table_owner IS NOT NULL
)
