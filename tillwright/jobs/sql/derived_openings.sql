-- Openings from the nearest reported balance, less the amounts up to its date.
WITH rules AS (SELECT DISTINCT child_pattern, parent_pattern FROM rollup_rules),
names AS (SELECT DISTINCT account FROM balance_rows),
parents AS (SELECT child_pattern, parent_pattern, min(account) AS parent FROM rules, names
            WHERE contains(lower(account), lower(parent_pattern)) GROUP BY ALL),
links AS (SELECT DISTINCT parent, account AS child FROM parents, names WHERE contains(lower(account), lower(child_pattern))),
totals AS (SELECT parent AS account, balance_date, sum(balance) AS extra FROM links JOIN balance_rows ON account = child GROUP BY ALL),
days AS (SELECT b.account, b.balance_date, max(b.balance + coalesce(t.extra, 0)) AS balance
         FROM balance_rows b LEFT JOIN totals t USING (account, balance_date) WHERE b.balance IS NOT NULL GROUP BY ALL),
want AS (SELECT account, min(transaction_date) - 1 AS opening_date FROM ledger_rows
         WHERE account NOT IN (SELECT account FROM checkpoint_rows) GROUP BY account),
chosen AS (SELECT w.*, coalesce((SELECT max(balance_date) FROM days d WHERE d.account = w.account AND balance_date < opening_date),
                                (SELECT min(balance_date) FROM days d WHERE d.account = w.account AND balance_date > opening_date)) AS balance_date
           FROM want w WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.account = w.account AND d.balance_date = w.opening_date))
SELECT account, opening_date, balance_date, CAST(balance AS DECIMAL(18,2)) AS balance,
       CAST(balance - coalesce((SELECT sum(amount) FROM ledger_rows l WHERE l.account = c.account
                                AND transaction_date <= c.balance_date), 0) AS DECIMAL(18,2)) AS opening_balance
FROM chosen c JOIN days USING (account, balance_date)
