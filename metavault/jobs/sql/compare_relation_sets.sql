-- Information-schema relation names present for only one of the source catalog and its replica.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT DISTINCT table_name AS n FROM info_tables
      WHERE table_catalog = (SELECT c FROM param) AND table_schema = 'information_schema' AND table_name IS NOT NULL),
l AS (SELECT DISTINCT table_name AS n FROM info_tables
      WHERE table_catalog = (SELECT t FROM param) AND table_schema = 'information_schema' AND table_name IS NOT NULL)
SELECT n AS relation_name, 'backup_only' AS side FROM b WHERE n NOT IN (SELECT n FROM l)
UNION ALL
SELECT n, 'live_only' FROM l WHERE n NOT IN (SELECT n FROM b)
