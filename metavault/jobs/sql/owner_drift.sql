-- Tables of the source catalog and its replica whose owner differs.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
)
SELECT DISTINCT b.table_schema, b.table_name, b.table_owner AS backup_owner, l.table_owner AS live_owner
FROM info_tables b JOIN info_tables l ON l.table_schema = b.table_schema AND l.table_name = b.table_name
WHERE b.table_catalog = (SELECT c FROM param) AND l.table_catalog = (SELECT t FROM param)
  AND b.table_schema <> 'information_schema' AND b.table_owner IS DISTINCT FROM l.table_owner
