-- Discrepancies over the ledger plus the transactions that any export adds, each as its earliest file lists it.
WITH parsed AS (
    SELECT e.*, regexp_extract(e.date_text,
        '^(\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) AS day_part
    FROM export_rows e
),
typed AS (
    SELECT file_time, file_name, account, coalesce(original_statement, '') AS original_statement,
           CAST(CASE WHEN day_part LIKE '____-__-__' THEN try_strptime(day_part, '%Y-%m-%d')
                     WHEN day_part <> '' THEN try_strptime(day_part, '%m/%d/%Y') END AS DATE) AS transaction_date,
           CASE WHEN regexp_full_match(amount_text, '-?\d+(\.\d+)?') THEN TRY_CAST(amount_text AS DECIMAL(18,2)) END AS amount
    FROM parsed
),
valid AS (SELECT * FROM typed WHERE account IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
          AND transaction_date >= DATE '2023-01-01'),
unseen AS (
    SELECT *, rank() OVER (PARTITION BY account, transaction_date, original_statement, amount ORDER BY file_time, file_name) AS file_no
    FROM valid v WHERE NOT EXISTS (
        SELECT 1 FROM ledger_rows l WHERE l.account = v.account AND l.transaction_date = v.transaction_date
        AND coalesce(l.original_statement, '') = v.original_statement AND l.amount = v.amount)
),
ledger AS (
    SELECT account, amount, reconciled FROM ledger_rows
    UNION ALL SELECT account, amount, false FROM unseen WHERE file_no = 1
),
latest_bal AS (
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
    FROM ledger GROUP BY account
)
SELECT t.account, c.last_reconciled_balance AS initial_balance, c.last_reconciled_date AS initial_date,
       o.online_balance, o.balance_date, t.open_count, CAST(t.open_total AS DECIMAL(18,2)) AS open_total,
       CAST(o.online_balance - c.last_reconciled_balance - t.open_total AS DECIMAL(18,2)) AS discrepancy
FROM totals t LEFT JOIN checkpoint_rows c USING (account) LEFT JOIN online o USING (account)
