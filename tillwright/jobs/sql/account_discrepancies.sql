-- Reported balance change since the checkpoint minus open rows, per ledger account.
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
searched AS (
    SELECT account, balance_date, initial_date, -discrepancy AS target FROM positions
    WHERE discrepancy IS NOT NULL AND discrepancy <> 0
)
SELECT account, initial_balance, initial_date, online_balance, balance_date, open_count, open_total, discrepancy
FROM positions
