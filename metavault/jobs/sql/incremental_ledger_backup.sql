-- The primary copy read back from the incremental snapshot.
SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo, tags, year, month FROM ledger_rows WHERE site = 'primary'
