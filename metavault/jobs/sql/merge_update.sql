-- Source catalog tables rows taking owner and comment from the replica's matching rows.
WITH param AS (
  SELECT min(t.table_catalog) AS c, min(t.table_catalog) || '_dr' AS t
  FROM info_tables t
  WHERE EXISTS (SELECT 1 FROM info_tables r WHERE r.table_catalog = t.table_catalog || '_dr')
),
upd AS (
  SELECT table_schema, table_name, count(*) AS k, first(table_owner) AS table_owner, first(comment) AS comment
  FROM info_tables WHERE table_catalog = (SELECT t FROM param)
  GROUP BY table_schema, table_name
)
SELECT t.table_catalog, t.table_schema, t.table_name, t.table_type, t.is_insertable_into,
       CASE WHEN u.k > 1 THEN error('several update rows') WHEN u.k IS NOT NULL THEN u.table_owner ELSE t.table_owner END AS table_owner,
       CASE WHEN u.k IS NOT NULL THEN u.comment ELSE t.comment END AS comment,
       t.created, t.created_by, t.last_altered, t.last_altered_by, t.data_source_format, t.storage_sub_directory
FROM info_tables t
LEFT JOIN upd u ON u.table_schema = t.table_schema AND u.table_name = t.table_name
WHERE t.table_catalog = (SELECT c FROM param)
