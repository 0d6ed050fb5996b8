-- Tables whose latest restore attempt failed, with its smallest error and the trial-restore statement.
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
restorable AS (
  SELECT table_catalog, table_schema, table_name, table_owner, data_source_format, storage_sub_directory, ddl
  FROM enriched
  WHERE table_schema <> 'information_schema' AND table_type = 'EXTERNAL'
    AND storage_sub_directory IS NOT NULL AND storage_sub_directory <> 'ERROR'
),
planned AS (
  SELECT table_catalog, table_schema, table_name, min(ddl) AS ddl
  FROM restorable WHERE ddl IS NOT NULL AND ddl <> 'None'
  GROUP BY table_catalog, table_schema, table_name
),
latest AS (
  SELECT table_catalog, table_schema, table_name, target_catalog,
         min(CASE WHEN attempt IS NOT NULL THEN {'a': -CAST(attempt AS BIGINT), 'f': error IS NOT NULL, 'e': error} END) AS o
  FROM restore_attempts
  GROUP BY table_catalog, table_schema, table_name, target_catalog
)
SELECT f.table_catalog, f.table_schema, f.table_name, f.target_catalog, f.o.e AS error,
       CASE WHEN p.ddl IS NOT NULL THEN regexp_replace(regexp_replace(CASE WHEN starts_with(array_to_string(list_transform(regexp_extract_all(p.ddl, '''(?:[^''\\]|\\[\s\S])*(?:''|\\?\z)|[^'']+'), lambda p: CASE WHEN starts_with(p, '''') THEN p ELSE regexp_replace(regexp_replace(p, '(^|[^\p{L}\p{Nd}_./-])`\Q' || f.table_catalog || '\E`\.', '\1`' || f.target_catalog || '`.', 'g'), '(^|[^\p{L}\p{Nd}_./-])\Q' || f.table_catalog || '\E\.', '\1' || f.target_catalog || '.', 'g') END), ''), 'CREATE TABLE ') AND NOT starts_with(array_to_string(list_transform(regexp_extract_all(p.ddl, '''(?:[^''\\]|\\[\s\S])*(?:''|\\?\z)|[^'']+'), lambda p: CASE WHEN starts_with(p, '''') THEN p ELSE regexp_replace(regexp_replace(p, '(^|[^\p{L}\p{Nd}_./-])`\Q' || f.table_catalog || '\E`\.', '\1`' || f.target_catalog || '`.', 'g'), '(^|[^\p{L}\p{Nd}_./-])\Q' || f.table_catalog || '\E\.', '\1' || f.target_catalog || '.', 'g') END), ''), 'CREATE TABLE IF NOT EXISTS ') THEN 'CREATE TABLE IF NOT EXISTS ' || substr(array_to_string(list_transform(regexp_extract_all(p.ddl, '''(?:[^''\\]|\\[\s\S])*(?:''|\\?\z)|[^'']+'), lambda p: CASE WHEN starts_with(p, '''') THEN p ELSE regexp_replace(regexp_replace(p, '(^|[^\p{L}\p{Nd}_./-])`\Q' || f.table_catalog || '\E`\.', '\1`' || f.target_catalog || '`.', 'g'), '(^|[^\p{L}\p{Nd}_./-])\Q' || f.table_catalog || '\E\.', '\1' || f.target_catalog || '.', 'g') END), ''), 14) ELSE array_to_string(list_transform(regexp_extract_all(p.ddl, '''(?:[^''\\]|\\[\s\S])*(?:''|\\?\z)|[^'']+'), lambda p: CASE WHEN starts_with(p, '''') THEN p ELSE regexp_replace(regexp_replace(p, '(^|[^\p{L}\p{Nd}_./-])`\Q' || f.table_catalog || '\E`\.', '\1`' || f.target_catalog || '`.', 'g'), '(^|[^\p{L}\p{Nd}_./-])\Q' || f.table_catalog || '\E\.', '\1' || f.target_catalog || '.', 'g') END), '') END, '(?m)^TBLPROPERTIES(?:[^A-Za-z0-9_][\s\S]*|\z)', ''), '(?m)^LOCATION ''[^\n]*\n?', '', 'g') END AS ddl
FROM latest f
LEFT JOIN planned p ON p.table_catalog = f.table_catalog AND p.table_schema = f.table_schema AND p.table_name = f.table_name
WHERE f.o.f
