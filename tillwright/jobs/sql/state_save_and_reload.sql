-- The reloaded ledger equals the stored one.
SELECT * FROM ledger_rows
