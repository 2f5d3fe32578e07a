-- First day after the checkpoint where the balance differs from checkpoint plus ledger movements.
WITH days AS (
    SELECT b.account, b.balance_date AS d, max(b.balance) AS balance
    FROM balance_rows b JOIN checkpoint_rows c USING (account)
    WHERE b.balance IS NOT NULL AND b.balance_date > c.last_reconciled_date
    GROUP BY 1, 2
),
expected AS (
    SELECT d.account, d.d, d.balance,
           CAST(c.last_reconciled_balance + coalesce((SELECT sum(l.amount) FROM ledger_rows l
                WHERE l.account = d.account AND l.transaction_date > c.last_reconciled_date
                  AND l.transaction_date <= d.d), 0) AS DECIMAL(18,2)) AS expected
    FROM days d JOIN checkpoint_rows c USING (account)
)
SELECT account, d AS divergence_date, balance, expected FROM (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY d) AS rn
    FROM expected WHERE balance <> expected
) WHERE rn = 1
