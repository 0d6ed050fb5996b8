-- The views relation with a 'None' definition column.
SELECT *, 'None' AS ddl FROM info_views
