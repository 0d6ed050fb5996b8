-- Drift of info_catalog_privileges between the source catalog and its replica: per distinct compared value,
-- the surplus count on the side that has more copies.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
b AS (SELECT coalesce(grantee, 'None') AS grantee, coalesce(privilege_type, 'None') AS privilege_type, coalesce(is_grantable, 'None') AS is_grantable, coalesce(inherited_from, 'None') AS inherited_from FROM info_catalog_privileges WHERE catalog_name = (SELECT c FROM param)),
l AS (SELECT coalesce(grantee, 'None') AS grantee, coalesce(privilege_type, 'None') AS privilege_type, coalesce(is_grantable, 'None') AS is_grantable, coalesce(inherited_from, 'None') AS inherited_from FROM info_catalog_privileges WHERE catalog_name = (SELECT t FROM param)),
u AS (SELECT *, 1 AS nb, 0 AS nl FROM b UNION ALL SELECT *, 0 AS nb, 1 AS nl FROM l),
g AS (SELECT grantee, privilege_type, is_grantable, inherited_from, sum(nb) AS nb, sum(nl) AS nl FROM u GROUP BY ALL)
SELECT grantee, privilege_type, is_grantable, inherited_from,
       CASE WHEN nb > nl THEN 'backup_only' ELSE 'live_only' END AS side,
       CAST(abs(nb - nl) AS BIGINT) AS n
FROM g WHERE nb <> nl
