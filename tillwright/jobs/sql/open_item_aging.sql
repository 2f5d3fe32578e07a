-- Open rows per account and age bucket, age measured to the latest balance date.
WITH d AS (
    SELECT account, max(balance_date) AS d FROM balance_rows WHERE balance IS NOT NULL GROUP BY account
),
aged AS (
    SELECT l.account, l.amount, d.d - l.transaction_date AS age
    FROM ledger_rows l JOIN d USING (account) WHERE NOT l.reconciled
)
SELECT account,
       CASE WHEN age < 0 THEN 'future' WHEN age <= 5 THEN '0-5' WHEN age <= 30 THEN '6-30'
            WHEN age <= 90 THEN '31-90' ELSE '91+' END AS bucket,
       count(*) AS open_count, CAST(sum(amount) AS DECIMAL(18,2)) AS open_total
FROM aged GROUP BY 1, 2
