-- Tables with no success yet and fewer than five attempts.
SELECT table_catalog, table_schema, table_name, target_catalog,
       max(attempt) AS attempts_made, CAST(max(attempt) + 1 AS INTEGER) AS next_attempt
FROM restore_attempts
GROUP BY table_catalog, table_schema, table_name, target_catalog
HAVING NOT bool_or(error IS NULL) AND max(attempt) < 5
