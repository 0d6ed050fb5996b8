-- Drift of info_tables between the source catalog and its replica: per distinct compared value,
-- the surplus count on the side that has more copies.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT coalesce(table_schema, 'None') AS table_schema, coalesce(table_name, 'None') AS table_name, coalesce(table_owner, 'None') AS table_owner, coalesce(data_source_format, 'None') AS data_source_format FROM info_tables WHERE table_catalog = (SELECT c FROM param) AND NOT EXISTS (SELECT 1 FROM info_views v WHERE v.table_catalog = (SELECT c FROM param)
        AND coalesce(v.table_schema, 'None') = coalesce(info_tables.table_schema, 'None')
        AND coalesce(v.table_name, 'None') = coalesce(info_tables.table_name, 'None'))),
l AS (SELECT coalesce(table_schema, 'None') AS table_schema, coalesce(table_name, 'None') AS table_name, coalesce(table_owner, 'None') AS table_owner, coalesce(data_source_format, 'None') AS data_source_format FROM info_tables WHERE table_catalog = (SELECT t FROM param) AND coalesce(table_schema, 'None') <> 'information_schema'),
u AS (SELECT *, 1 AS nb, 0 AS nl FROM b UNION ALL SELECT *, 0 AS nb, 1 AS nl FROM l),
g AS (SELECT table_schema, table_name, table_owner, data_source_format, sum(nb) AS nb, sum(nl) AS nl FROM u GROUP BY ALL)
SELECT table_schema, table_name, table_owner, data_source_format,
       CASE WHEN nb > nl THEN 'backup_only' ELSE 'live_only' END AS side,
       CAST(abs(nb - nl) AS BIGINT) AS n
FROM g WHERE nb <> nl
