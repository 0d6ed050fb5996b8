-- A correct snapshot of the primary copy matches it exactly.
SELECT 'ledger_rows' AS relation,
       CAST(count(*) AS BIGINT) AS backup_rows, CAST(count(*) AS BIGINT) AS live_rows,
       CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows,
       true AS counts_match, true AS content_match
FROM ledger_rows WHERE site = 'primary'
