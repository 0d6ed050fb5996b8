-- Ledger rows whose count differs between the primary and the replica copy.
WITH tagged AS (
  SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo,
         list_sort(map_entries(tags)) AS tags, year, month,
         CAST(site = 'primary' AS INTEGER) AS nb, CAST(site = 'replica' AS INTEGER) AS nl
  FROM ledger_rows WHERE site IN ('primary', 'replica')
),
counts AS (
  SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo, tags, year, month, CAST(sum(nb) AS BIGINT) AS nb, CAST(sum(nl) AS BIGINT) AS nl FROM tagged GROUP BY ALL
)
SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo, map_from_entries(tags) AS tags, year, month,
       CASE WHEN nb > nl THEN 'backup_only' ELSE 'live_only' END AS side,
       CAST(abs(nb - nl) AS BIGINT) AS n
FROM counts WHERE nb <> nl
