-- Each table's restore state from the attempt log.
SELECT table_catalog, table_schema, table_name, target_catalog,
       max(attempt) AS attempts_made,
       bool_or(error IS NULL) AS succeeded,
       CASE WHEN bool_or(error IS NULL) THEN 'succeeded'
            WHEN max(attempt) >= 5 THEN 'exhausted' ELSE 'pending' END AS status,
       min(CASE WHEN attempt IS NOT NULL THEN {'a': -CAST(attempt AS BIGINT), 'f': error IS NOT NULL, 'e': error} END).e AS last_error,
       min(attempted_at) AS first_attempt_at,
       max(attempted_at) AS last_attempt_at
FROM restore_attempts
GROUP BY table_catalog, table_schema, table_name, target_catalog
