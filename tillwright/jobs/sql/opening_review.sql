-- First-day transactions of accounts with neither a checkpoint nor a reported opening.
WITH u AS (
    SELECT account, min(transaction_date) AS earliest_date FROM ledger_rows
    WHERE account NOT IN (SELECT account FROM checkpoint_rows) GROUP BY account
),
missing AS (
    SELECT * FROM u WHERE NOT EXISTS (
        SELECT 1 FROM balance_rows b WHERE b.account = u.account AND b.balance_date = u.earliest_date - 1
          AND b.balance IS NOT NULL)
)
SELECT l.id, l.account, l.transaction_date, l.merchant, l.amount
FROM ledger_rows l JOIN missing m ON l.account = m.account AND l.transaction_date = m.earliest_date
