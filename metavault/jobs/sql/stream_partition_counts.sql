-- Row counts per site, year and month.
SELECT site, year, month, CAST(count(*) AS BIGINT) AS rows FROM ledger_rows GROUP BY site, year, month
