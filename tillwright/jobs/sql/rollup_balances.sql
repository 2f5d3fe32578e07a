-- Parent balances raised by their children's total on the same date.
WITH rules AS (SELECT DISTINCT child_pattern, parent_pattern FROM rollup_rules),
accts AS (SELECT DISTINCT account FROM balance_rows),
parents AS (
    SELECT r.child_pattern, r.parent_pattern, min(a.account) AS parent
    FROM rules r JOIN accts a ON contains(lower(a.account), lower(r.parent_pattern)) GROUP BY 1, 2
),
links AS (
    SELECT DISTINCT p.parent, a.account AS child
    FROM parents p JOIN accts a ON contains(lower(a.account), lower(p.child_pattern))
),
totals AS (
    SELECT k.parent, b.balance_date, coalesce(sum(b.balance), 0) AS total
    FROM links k JOIN balance_rows b ON b.account = k.child GROUP BY 1, 2
)
SELECT b.balance_date, b.account,
       CAST(CASE WHEN t.parent IS NOT NULL THEN b.balance + t.total ELSE b.balance END AS DECIMAL(18,2)) AS balance
FROM balance_rows b LEFT JOIN totals t ON t.parent = b.account AND t.balance_date = b.balance_date
