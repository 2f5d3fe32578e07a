-- The ledger without open rows dated before the cutoff.
SELECT * FROM ledger_rows WHERE NOT (NOT reconciled AND transaction_date < DATE '2023-01-01')
