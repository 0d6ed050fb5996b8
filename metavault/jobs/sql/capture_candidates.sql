-- External tables with a known format other than UNITY_CATALOG.
SELECT * FROM info_tables
WHERE table_type = 'EXTERNAL' AND data_source_format IS NOT NULL AND data_source_format <> 'UNITY_CATALOG'
