-- Open rows dated before the cutoff.
SELECT id, transaction_date, merchant, amount, account FROM ledger_rows
WHERE NOT reconciled AND transaction_date < DATE '2023-01-01'
