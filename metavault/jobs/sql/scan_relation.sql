-- The tables relation as stored.
SELECT * FROM info_tables
