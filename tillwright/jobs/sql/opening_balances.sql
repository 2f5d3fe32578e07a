-- The balance dated exactly one day before each unseeded account's first transaction.
WITH u AS (
    SELECT account, min(transaction_date) AS earliest_date FROM ledger_rows
    WHERE account NOT IN (SELECT account FROM checkpoint_rows) GROUP BY account
)
SELECT u.account, u.earliest_date, CAST(u.earliest_date - INTERVAL 1 DAY AS DATE) AS opening_date,
       (SELECT max(b.balance) FROM balance_rows b
        WHERE b.account = u.account AND b.balance_date = u.earliest_date - 1 AND b.balance IS NOT NULL) AS opening_balance
FROM u
