-- The relation-name gate of every catalog that has a replica.
WITH cats AS (
  SELECT DISTINCT substr(table_catalog, 1, length(table_catalog) - 3) AS c FROM info_tables WHERE table_catalog LIKE '%\_dr' ESCAPE '\'
),
b AS (SELECT DISTINCT k.c, t.table_name AS n FROM cats k JOIN info_tables t
      ON t.table_catalog = k.c AND t.table_schema = 'information_schema' AND t.table_name IS NOT NULL),
l AS (SELECT DISTINCT k.c, t.table_name AS n FROM cats k JOIN info_tables t
      ON t.table_catalog = k.c || '_dr' AND t.table_schema = 'information_schema' AND t.table_name IS NOT NULL)
SELECT c AS catalog, n AS relation_name, 'backup_only' AS side FROM b WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.c = b.c AND l.n = b.n)
UNION ALL
SELECT c, n, 'live_only' FROM l WHERE NOT EXISTS (SELECT 1 FROM b WHERE l.c = b.c AND l.n = b.n)
