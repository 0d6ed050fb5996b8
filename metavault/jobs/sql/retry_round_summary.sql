-- Per attempt number: tables tried, succeeded and failed.
WITH per_try AS (
  SELECT table_catalog, table_schema, table_name, target_catalog, attempt, bool_or(error IS NULL) AS ok
  FROM restore_attempts WHERE attempt IS NOT NULL
  GROUP BY table_catalog, table_schema, table_name, target_catalog, attempt
)
SELECT attempt, CAST(count(*) AS BIGINT) AS tables_attempted, CAST(count_if(ok) AS BIGINT) AS succeeded,
       CAST(count(*) - count_if(ok) AS BIGINT) AS failed
FROM per_try GROUP BY attempt
