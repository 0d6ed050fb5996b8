-- Captured definitions with the source catalog qualifier renamed to the target.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
)
SELECT d.table_catalog, d.table_schema, d.table_name, array_to_string(list_transform(regexp_extract_all(d.ddl, '''(?:[^''\\]|\\[\s\S])*(?:''|\\?\z)|[^'']+'), lambda p: CASE WHEN starts_with(p, '''') THEN p ELSE regexp_replace(regexp_replace(p, '(^|[^\p{L}\p{Nd}_./-])`\Q' || d.table_catalog || '\E`\.', '\1`' || param.t || '`.', 'g'), '(^|[^\p{L}\p{Nd}_./-])\Q' || d.table_catalog || '\E\.', '\1' || param.t || '.', 'g') END), '') AS ddl
FROM ddl_captures d, param
