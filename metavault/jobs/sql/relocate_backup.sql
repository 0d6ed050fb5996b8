-- The stored tables relation with each bucket of external tables replaced by its copy; other external locations have none.
WITH tables AS (
  SELECT * EXCLUDE (relation), table_type = 'EXTERNAL' AND coalesce(storage_sub_directory, 'ERROR') <> 'ERROR' AS captured,
         regexp_extract(storage_sub_directory, '^s3://[^/]+') AS bucket
  FROM later_objects WHERE relation = 'tables'
),
moved AS (
  SELECT *, CASE WHEN bucket <> '' THEN bucket || '-dr' || substr(storage_sub_directory, length(bucket) + 1) END AS target FROM tables
)
SELECT table_catalog, table_schema, table_name, table_type, is_insertable_into, table_owner, comment, created, created_by,
       last_altered, last_altered_by, data_source_format,
       CASE WHEN captured THEN coalesce(target, 'ERROR') ELSE storage_sub_directory END AS storage_sub_directory,
       CASE WHEN NOT captured THEN ddl WHEN target IS NOT NULL THEN array_to_string(list_transform(string_split(ddl, chr(10)), lambda line:
         CASE WHEN starts_with(line, 'LOCATION ''') THEN 'LOCATION ''' || replace(replace(target, '\', '\\'), '''', '\''') || '''' ELSE line END), chr(10)) END AS ddl
FROM moved
