-- Latest non-null balance per account, largest on ties.
SELECT account, balance_date, online_balance FROM (
    SELECT account, balance_date, balance AS online_balance,
           row_number() OVER (PARTITION BY account ORDER BY balance_date DESC, balance DESC) AS rn
    FROM balance_rows WHERE balance IS NOT NULL
) WHERE rn = 1
