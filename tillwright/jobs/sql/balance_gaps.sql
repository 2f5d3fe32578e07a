-- Calendar days missing strictly inside each account's balance series.
WITH present AS (SELECT DISTINCT account, balance_date FROM balance_rows WHERE balance IS NOT NULL),
span AS (SELECT account, min(balance_date) AS lo, max(balance_date) AS hi FROM present GROUP BY account),
days AS (
    SELECT account, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM span WHERE hi - lo >= 2
)
SELECT d.account, d.missing_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.account = d.account AND p.balance_date = d.missing_date)
