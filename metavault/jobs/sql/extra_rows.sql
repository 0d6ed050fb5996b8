-- Replica minus primary as bags: each row value max(l - b, 0) times.
WITH tagged AS (
  SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo,
         list_sort(map_entries(tags)) AS tags, year, month,
         CAST(site = 'primary' AS INTEGER) AS nb, CAST(site = 'replica' AS INTEGER) AS nl
  FROM ledger_rows WHERE site IN ('primary', 'replica')
),
counts AS (
  SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo, tags, year, month, CAST(sum(nb) AS BIGINT) AS nb, CAST(sum(nl) AS BIGINT) AS nl FROM tagged GROUP BY ALL
),
rep AS (SELECT *, unnest(range(nl - nb)) AS copy FROM counts WHERE nl > nb)
SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo, map_from_entries(tags) AS tags, year, month FROM rep
