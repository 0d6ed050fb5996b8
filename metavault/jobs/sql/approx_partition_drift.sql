-- Partitions whose primary and replica bags truly differ, with exact counts.
WITH tagged AS (
  SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo,
         list_sort(map_entries(tags)) AS tags, year, month,
         CAST(site = 'primary' AS INTEGER) AS nb, CAST(site = 'replica' AS INTEGER) AS nl
  FROM ledger_rows WHERE site IN ('primary', 'replica')
),
counts AS (
  SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo, tags, year, month, CAST(sum(nb) AS BIGINT) AS nb, CAST(sum(nl) AS BIGINT) AS nl FROM tagged GROUP BY ALL
)
SELECT year, month, CAST(sum(nb) AS BIGINT) AS backup_rows, CAST(sum(nl) AS BIGINT) AS live_rows
FROM counts GROUP BY year, month
HAVING sum(CASE WHEN nb <> nl THEN 1 ELSE 0 END) > 0
