-- Distinct captured table definitions rewritten for a production restore (location kept).
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
d AS (SELECT DISTINCT * FROM ddl_captures WHERE starts_with(ddl, 'CREATE TABLE'))
SELECT d.table_catalog, d.table_schema, d.table_name,
       regexp_replace(CASE WHEN starts_with(array_to_string(list_transform(regexp_extract_all(d.ddl, '''(?:[^''\\]|\\[\s\S])*(?:''|\\?\z)|[^'']+'), lambda p: CASE WHEN starts_with(p, '''') THEN p ELSE regexp_replace(regexp_replace(p, '(^|[^\p{L}\p{Nd}_./-])`\Q' || d.table_catalog || '\E`\.', '\1`' || param.t || '`.', 'g'), '(^|[^\p{L}\p{Nd}_./-])\Q' || d.table_catalog || '\E\.', '\1' || param.t || '.', 'g') END), ''), 'CREATE TABLE ') AND NOT starts_with(array_to_string(list_transform(regexp_extract_all(d.ddl, '''(?:[^''\\]|\\[\s\S])*(?:''|\\?\z)|[^'']+'), lambda p: CASE WHEN starts_with(p, '''') THEN p ELSE regexp_replace(regexp_replace(p, '(^|[^\p{L}\p{Nd}_./-])`\Q' || d.table_catalog || '\E`\.', '\1`' || param.t || '`.', 'g'), '(^|[^\p{L}\p{Nd}_./-])\Q' || d.table_catalog || '\E\.', '\1' || param.t || '.', 'g') END), ''), 'CREATE TABLE IF NOT EXISTS ') THEN 'CREATE TABLE IF NOT EXISTS ' || substr(array_to_string(list_transform(regexp_extract_all(d.ddl, '''(?:[^''\\]|\\[\s\S])*(?:''|\\?\z)|[^'']+'), lambda p: CASE WHEN starts_with(p, '''') THEN p ELSE regexp_replace(regexp_replace(p, '(^|[^\p{L}\p{Nd}_./-])`\Q' || d.table_catalog || '\E`\.', '\1`' || param.t || '`.', 'g'), '(^|[^\p{L}\p{Nd}_./-])\Q' || d.table_catalog || '\E\.', '\1' || param.t || '.', 'g') END), ''), 14) ELSE array_to_string(list_transform(regexp_extract_all(d.ddl, '''(?:[^''\\]|\\[\s\S])*(?:''|\\?\z)|[^'']+'), lambda p: CASE WHEN starts_with(p, '''') THEN p ELSE regexp_replace(regexp_replace(p, '(^|[^\p{L}\p{Nd}_./-])`\Q' || d.table_catalog || '\E`\.', '\1`' || param.t || '`.', 'g'), '(^|[^\p{L}\p{Nd}_./-])\Q' || d.table_catalog || '\E\.', '\1' || param.t || '.', 'g') END), '') END, '(?m)^TBLPROPERTIES(?:[^A-Za-z0-9_][\s\S]*|\z)', '') AS ddl
FROM d, param
