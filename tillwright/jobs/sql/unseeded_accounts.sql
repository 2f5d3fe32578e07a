-- Ledger accounts with no checkpoint and their first transaction date.
SELECT account, min(transaction_date) AS earliest_date FROM ledger_rows
WHERE account NOT IN (SELECT account FROM checkpoint_rows) GROUP BY account
