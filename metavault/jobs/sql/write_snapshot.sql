-- The columns relation read back from its snapshot.
SELECT * FROM info_columns
