-- Checkpoints plus openings for unseeded accounts from rolled-up or typed balances.
WITH rrules AS (SELECT DISTINCT child_pattern, parent_pattern FROM rollup_rules),
baccts AS (SELECT DISTINCT account FROM balance_rows),
bparents AS (
    SELECT r.child_pattern, r.parent_pattern, min(a.account) AS parent
    FROM rrules r JOIN baccts a ON contains(lower(a.account), lower(r.parent_pattern)) GROUP BY 1, 2
),
blinks AS (
    SELECT DISTINCT p.parent, a.account AS child
    FROM bparents p JOIN baccts a ON contains(lower(a.account), lower(p.child_pattern))
),
btotals AS (
    SELECT k.parent, b.balance_date, coalesce(sum(b.balance), 0) AS total
    FROM blinks k JOIN balance_rows b ON b.account = k.child GROUP BY 1, 2
),
rolled AS (
    SELECT b.balance_date, b.account,
           CAST(CASE WHEN t.parent IS NOT NULL THEN b.balance + t.total ELSE b.balance END AS DECIMAL(18,2)) AS balance
    FROM balance_rows b LEFT JOIN btotals t ON t.parent = b.account AND t.balance_date = b.balance_date
),
u AS (SELECT account, min(transaction_date) AS e FROM ledger_rows
      WHERE account NOT IN (SELECT account FROM checkpoint_rows) GROUP BY account),
reported AS (
    SELECT u.account, u.e,
           (SELECT max(r.balance) FROM rolled r WHERE r.account = u.account AND r.balance_date = u.e - 1
              AND r.balance IS NOT NULL) AS v
    FROM u
),
typed AS (
    SELECT account, balance_date,
           CAST(trim(replace(replace(balance_text, '$', ''), ',', '')) AS DECIMAL(18,2)) AS v
    FROM manual_openings
    WHERE regexp_full_match(trim(replace(replace(balance_text, '$', ''), ',', '')), '-?\d+(\.\d{1,2})?')
),
manual AS (
    SELECT account, v, balance_date FROM (
        SELECT *, row_number() OVER (PARTITION BY account ORDER BY v DESC, balance_date DESC NULLS LAST) AS rn
        FROM typed) WHERE rn = 1
)
SELECT account, last_reconciled_balance, last_reconciled_date FROM checkpoint_rows
UNION ALL
SELECT r.account, coalesce(r.v, m.v) AS last_reconciled_balance,
       CASE WHEN r.v IS NOT NULL THEN CAST(r.e - 1 AS DATE) ELSE CAST(coalesce(m.balance_date, r.e - 1) AS DATE) END
FROM reported r LEFT JOIN manual m USING (account)
WHERE coalesce(r.v, m.v) IS NOT NULL
