-- Balance accounts without ledger rows.
SELECT account, count(*) AS row_count, max(balance_date) AS last_date FROM balance_rows
WHERE account NOT IN (SELECT account FROM ledger_rows) GROUP BY account
