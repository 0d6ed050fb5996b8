-- Row counts of the primary and replica ledger copies.
SELECT CAST(count_if(site = 'primary') AS BIGINT) AS backup_rows,
       CAST(count_if(site = 'replica') AS BIGINT) AS live_rows,
       count_if(site = 'primary') = count_if(site = 'replica') AS counts_match
FROM ledger_rows
