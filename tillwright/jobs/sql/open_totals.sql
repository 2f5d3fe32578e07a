-- Per ledger account, count and exact sum of open rows.
SELECT account, count(*) FILTER (WHERE NOT reconciled) AS open_count,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT reconciled), 0) AS DECIMAL(18,2)) AS open_total
FROM ledger_rows GROUP BY account
