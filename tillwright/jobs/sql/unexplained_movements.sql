-- Stretches between known balances in which the ledger moved by another amount.
WITH rules AS (SELECT DISTINCT child_pattern, parent_pattern FROM rollup_rules),
names AS (SELECT DISTINCT account FROM balance_rows),
parents AS (SELECT child_pattern, parent_pattern, min(account) AS parent FROM rules, names
            WHERE contains(lower(account), lower(parent_pattern)) GROUP BY ALL),
links AS (SELECT DISTINCT parent, account AS child FROM parents, names WHERE contains(lower(account), lower(child_pattern))),
totals AS (SELECT parent AS account, balance_date, sum(balance) AS extra FROM links JOIN balance_rows ON account = child GROUP BY ALL),
days AS (SELECT b.account, b.balance_date, max(b.balance + coalesce(t.extra, 0)) AS balance
         FROM balance_rows b LEFT JOIN totals t USING (account, balance_date) WHERE b.balance IS NOT NULL GROUP BY ALL),
checked AS (SELECT * FROM checkpoint_rows WHERE account IN (SELECT account FROM ledger_rows)),
known AS (SELECT account, last_reconciled_date AS day, last_reconciled_balance AS balance FROM checked
          UNION ALL SELECT account, balance_date, balance FROM days JOIN checked USING (account) WHERE balance_date > last_reconciled_date),
stretches AS (SELECT account, lag(day) OVER w AS from_date, day AS to_date, balance - lag(balance) OVER w AS balance_change
              FROM known WINDOW w AS (PARTITION BY account ORDER BY day)),
moved AS (SELECT s.*, coalesce((SELECT sum(amount) FROM ledger_rows l WHERE l.account = s.account
                                AND transaction_date > from_date AND transaction_date <= to_date), 0) AS ledger_change
          FROM stretches s WHERE from_date IS NOT NULL)
SELECT account, from_date, to_date, CAST(balance_change AS DECIMAL(18,2)) AS balance_change,
       CAST(ledger_change AS DECIMAL(18,2)) AS ledger_change, CAST(balance_change - ledger_change AS DECIMAL(18,2)) AS unexplained,
       (SELECT count(*) FROM ledger_rows l WHERE l.account = m.account AND transaction_date > from_date
        AND transaction_date <= to_date AND amount = ledger_change - balance_change) AS suspects
FROM moved m WHERE balance_change != ledger_change
