-- Each entry's rows from the copy that loaded it last; from the primary if both did at once.
WITH latest AS (
  SELECT entry_id, max(loaded_at) FILTER (site = 'primary') AS p, max(loaded_at) FILTER (site = 'replica') AS r
  FROM ledger_rows WHERE site IN ('primary', 'replica') GROUP BY entry_id
)
SELECT l.* EXCLUDE (site) FROM ledger_rows l JOIN latest USING (entry_id)
WHERE site = CASE WHEN p IS NULL OR r > p THEN 'replica' ELSE 'primary' END
