-- Per catalog: what a backup captures, what fails and what a restore skips.
WITH loc AS (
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
vc AS (
  SELECT table_catalog, table_schema, table_name,
         CASE WHEN min(ddl) <> max(ddl) THEN error('conflicting captured definitions') ELSE min(ddl) END AS captured_ddl
  FROM ddl_captures GROUP BY table_catalog, table_schema, table_name
),
v AS (
  SELECT w.table_catalog, CAST(count(*) AS BIGINT) AS views, CAST(count_if(coalesce(c.captured_ddl, 'None') = 'None') AS BIGINT) AS views_without_ddl
  FROM info_views w LEFT JOIN vc c
    ON c.table_catalog = w.table_catalog AND c.table_schema = w.table_schema AND c.table_name = w.table_name
  GROUP BY w.table_catalog
),
t AS (
  SELECT table_catalog,
    CAST(count(*) AS BIGINT) AS objects,
    CAST(count_if(table_type = 'EXTERNAL' AND data_source_format IS NOT NULL AND data_source_format <> 'UNITY_CATALOG') AS BIGINT) AS candidates,
    CAST(count_if(table_type = 'EXTERNAL' AND storage_sub_directory = 'ERROR') AS BIGINT) AS failed,
    CAST(count_if(table_schema <> 'information_schema' AND table_type = 'EXTERNAL' AND storage_sub_directory IS NOT NULL AND storage_sub_directory <> 'ERROR') AS BIGINT) AS restorable,
    CAST(count_if(table_schema <> 'information_schema' AND table_type = 'EXTERNAL' AND storage_sub_directory IS NOT NULL AND storage_sub_directory <> 'ERROR'
                  AND ddl IS NOT NULL AND ddl <> 'None') AS BIGINT) AS with_definition,
    CAST(count_if(table_schema <> 'information_schema' AND table_type <> 'EXTERNAL' AND storage_sub_directory IS NOT NULL AND storage_sub_directory <> 'ERROR') AS BIGINT) AS skipped_non_external
  FROM enriched WHERE table_catalog IS NOT NULL GROUP BY table_catalog
)
SELECT t.table_catalog, t.objects, t.candidates, t.failed, t.restorable, t.with_definition, t.skipped_non_external,
       coalesce(v.views, 0) AS views, coalesce(v.views_without_ddl, 0) AS views_without_ddl
FROM t LEFT JOIN v ON v.table_catalog = t.table_catalog
