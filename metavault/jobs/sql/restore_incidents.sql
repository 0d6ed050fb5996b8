-- Failures of each target catalog, cut into incidents wherever more than 30 minutes pass without one.
WITH failures AS (SELECT DISTINCT * FROM restore_attempts WHERE error IS NOT NULL),
marked AS (
  SELECT *, coalesce(attempted_at - lag(attempted_at) OVER w > INTERVAL 30 MINUTE, true) AS begins
  FROM failures WINDOW w AS (PARTITION BY target_catalog ORDER BY attempted_at)
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY target_catalog ORDER BY attempted_at) AS incident FROM marked
),
errors AS (
  SELECT target_catalog, incident, error, row_number() OVER (PARTITION BY target_catalog, incident ORDER BY count(*) DESC, error) AS place
  FROM numbered GROUP BY target_catalog, incident, error
)
SELECT n.target_catalog, min(attempted_at) AS started_at, max(attempted_at) AS ended_at, count(*) AS failures,
       count(DISTINCT (table_catalog, table_schema, table_name)) AS tables,
       count(DISTINCT (table_catalog, table_schema, table_name)) FILTER (NOT EXISTS (
         SELECT 1 FROM restore_attempts r WHERE r.error IS NULL AND r.target_catalog = n.target_catalog
         AND r.table_catalog = n.table_catalog AND r.table_schema = n.table_schema AND r.table_name = n.table_name)) AS unresolved_tables,
       any_value(e.error) AS main_error
FROM numbered n JOIN errors e ON e.target_catalog = n.target_catalog AND e.incident = n.incident AND e.place = 1
GROUP BY n.target_catalog, n.incident
