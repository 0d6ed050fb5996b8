-- The columns relation without volatile columns.
SELECT table_schema, table_name, column_name, data_type, is_nullable, partition_index FROM info_columns
