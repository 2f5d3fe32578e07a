-- Every open ledger row, any date.
SELECT account, id, transaction_date, amount FROM ledger_rows WHERE NOT reconciled
