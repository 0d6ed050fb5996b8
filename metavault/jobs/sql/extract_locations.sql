-- Each described table's location: the Location row with the highest position.
SELECT table_catalog, table_schema, table_name,
       min({'p': -CAST(pos AS BIGINT), 'm': data_type IS NULL, 'd': data_type}).d AS location
FROM describe_output
WHERE col_name = 'Location' AND pos IS NOT NULL
GROUP BY table_catalog, table_schema, table_name
