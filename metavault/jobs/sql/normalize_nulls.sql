-- The tables relation with NULL strings replaced by 'None'.
SELECT coalesce(table_catalog, 'None') AS table_catalog, coalesce(table_schema, 'None') AS table_schema,
       coalesce(table_name, 'None') AS table_name, coalesce(table_type, 'None') AS table_type,
       coalesce(is_insertable_into, 'None') AS is_insertable_into, coalesce(table_owner, 'None') AS table_owner,
       coalesce(comment, 'None') AS comment, created, coalesce(created_by, 'None') AS created_by,
       last_altered, coalesce(last_altered_by, 'None') AS last_altered_by,
       coalesce(data_source_format, 'None') AS data_source_format,
       coalesce(storage_sub_directory, 'None') AS storage_sub_directory
FROM info_tables
