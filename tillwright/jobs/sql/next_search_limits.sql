-- Next subset-size limits and their combination counts for accounts over 20 open rows.
WITH RECURSIVE latest_bal AS (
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
),
acc AS (SELECT account, open_count AS n FROM positions
        WHERE discrepancy IS NOT NULL AND discrepancy <> 0 AND open_count > 20),
opts AS (
    SELECT account, n, 'small' AS option, 2 AS max_size FROM acc
    UNION ALL SELECT account, n, 'medium', least(3, n) FROM acc
    UNION ALL SELECT account, n, 'high', least(greatest(1 + CAST(ceil((n - 1) / 20.0) AS BIGINT), 5), n) FROM acc
    UNION ALL SELECT account, n, 'all', n FROM acc
),
terms(account, option, n, max_size, r, term, total) AS (
    SELECT account, option, n, max_size, 1, CAST(n AS HUGEINT), CAST(n AS HUGEINT) FROM opts
    UNION ALL
    SELECT account, option, n, max_size, r + 1, term * (n - r) // (r + 1), total + term * (n - r) // (r + 1)
    FROM terms WHERE r < max_size AND total <= 9223372036854775807
)
SELECT account, option, CAST(max_size AS INTEGER) AS max_size,
       CASE WHEN max(r) = max_size AND max(total) <= 9223372036854775807 THEN CAST(max(total) AS BIGINT) END
           AS combinations
FROM terms GROUP BY account, option, max_size
