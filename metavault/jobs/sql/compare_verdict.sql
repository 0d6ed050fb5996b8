-- One verdict row for the ledger copies.
WITH tagged AS (
  SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo,
         list_sort(map_entries(tags)) AS tags, year, month,
         CAST(site = 'primary' AS INTEGER) AS nb, CAST(site = 'replica' AS INTEGER) AS nl
  FROM ledger_rows WHERE site IN ('primary', 'replica')
),
counts AS (
  SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo, tags, year, month, CAST(sum(nb) AS BIGINT) AS nb, CAST(sum(nl) AS BIGINT) AS nl FROM tagged GROUP BY ALL
),
tot AS (SELECT CAST(coalesce(sum(nb), 0) AS BIGINT) AS backup_rows,
         CAST(coalesce(sum(nl), 0) AS BIGINT) AS live_rows,
         CAST(coalesce(sum(greatest(nb - nl, 0)), 0) AS BIGINT) AS missing_rows,
         CAST(coalesce(sum(greatest(nl - nb, 0)), 0) AS BIGINT) AS extra_rows FROM counts)
SELECT 'ledger_rows' AS relation, backup_rows, live_rows, missing_rows, extra_rows,
       backup_rows = live_rows AS counts_match, missing_rows = 0 AND extra_rows = 0 AS content_match
FROM tot
