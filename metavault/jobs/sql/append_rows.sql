-- The primary copy read back after the first batch and the appended second batch.
SELECT entry_id, account_id, account_name, amount, currency, booked_at, loaded_at, memo, tags, year, month FROM ledger_rows WHERE site = 'primary'
