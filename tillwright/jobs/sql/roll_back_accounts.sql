-- For accounts that do not add up, the newest saved checkpoint from which ledger and latest balance agree.
WITH latest_bal AS (
    SELECT account, max(balance_date) AS balance_date FROM balance_rows WHERE balance IS NOT NULL GROUP BY account
),
online AS (
    SELECT l.account, l.balance_date, max(b.balance) AS online_balance
    FROM latest_bal l JOIN balance_rows b ON b.account = l.account AND b.balance_date = l.balance_date
    WHERE b.balance IS NOT NULL GROUP BY l.account, l.balance_date
),
totals AS (
    SELECT account, count(*) FILTER (WHERE NOT reconciled) AS open_count,
           coalesce(sum(amount) FILTER (WHERE NOT reconciled), 0) AS open_total
    FROM ledger_rows GROUP BY account
),
positions AS (
    SELECT t.account, c.last_reconciled_balance AS initial_balance, c.last_reconciled_date AS initial_date,
           o.online_balance, o.balance_date, t.open_count, CAST(t.open_total AS DECIMAL(18,2)) AS open_total,
           CAST(o.online_balance - c.last_reconciled_balance - t.open_total AS DECIMAL(18,2)) AS discrepancy
    FROM totals t LEFT JOIN checkpoint_rows c USING (account) LEFT JOIN online o USING (account)
),
sound AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.account ORDER BY saved_at DESC, state_name DESC) AS newest
    FROM saved_checkpoints s JOIN positions p USING (account)
    WHERE discrepancy <> 0 AND online_balance = s.last_reconciled_balance + coalesce(
        (SELECT sum(amount) FROM ledger_rows l WHERE l.account = s.account AND transaction_date > s.last_reconciled_date), 0)
)
SELECT account, state_name, saved_at, last_reconciled_balance, last_reconciled_date,
       (SELECT count(*) FROM ledger_rows l WHERE l.account = s.account AND reconciled
        AND transaction_date > last_reconciled_date) AS reopened,
       (SELECT count(*) FROM ledger_rows l WHERE l.account = s.account AND NOT reconciled
        AND transaction_date <= last_reconciled_date) AS closed
FROM sound s WHERE newest = 1
