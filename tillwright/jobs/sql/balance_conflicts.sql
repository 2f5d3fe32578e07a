-- Account days with two or more distinct non-null balances.
SELECT account, balance_date, count(*) AS row_count, count(DISTINCT balance) AS distinct_values,
       min(balance) AS min_balance, max(balance) AS max_balance
FROM balance_rows GROUP BY 1, 2 HAVING count(DISTINCT balance) >= 2
