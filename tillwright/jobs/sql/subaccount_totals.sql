-- Per rule and date, the children's total of non-null balances.
WITH rules AS (SELECT DISTINCT child_pattern, parent_pattern FROM rollup_rules),
kids AS (
    SELECT r.child_pattern, r.parent_pattern, b.balance_date, b.balance
    FROM rules r JOIN balance_rows b ON contains(lower(b.account), lower(r.child_pattern))
)
SELECT child_pattern, parent_pattern, balance_date, CAST(coalesce(sum(balance), 0) AS DECIMAL(18,2)) AS child_total
FROM kids GROUP BY 1, 2, 3
