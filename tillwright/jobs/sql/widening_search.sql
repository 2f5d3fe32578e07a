-- First size band (1-2, then 3) with a match for accounts over 20 open rows.
WITH latest_bal AS (
    SELECT account, max(balance_date) AS balance_date FROM balance_rows WHERE balance IS NOT NULL GROUP BY account
),
online AS (
    SELECT l.account, l.balance_date, max(b.balance) AS online_balance
    FROM latest_bal l JOIN balance_rows b ON b.account = l.account AND b.balance_date = l.balance_date
    WHERE b.balance IS NOT NULL GROUP BY l.account, l.balance_date
),
totals AS (
    SELECT account, count(*) FILTER (WHERE NOT reconciled) AS open_count,
           coalesce(sum(amount) FILTER (WHERE NOT reconciled), 0) AS open_total
    FROM ledger_rows GROUP BY account
),
positions AS (
    SELECT t.account, c.last_reconciled_balance AS initial_balance, c.last_reconciled_date AS initial_date,
           o.online_balance, o.balance_date, t.open_count, CAST(t.open_total AS DECIMAL(18,2)) AS open_total,
           CAST(o.online_balance - c.last_reconciled_balance - t.open_total AS DECIMAL(18,2)) AS discrepancy
    FROM totals t LEFT JOIN checkpoint_rows c USING (account) LEFT JOIN online o USING (account)
),
searched AS (
    SELECT account, balance_date, initial_date, -discrepancy AS target FROM positions
    WHERE discrepancy IS NOT NULL AND discrepancy <> 0
),
big AS (SELECT s.account, CAST(s.target * 100 AS BIGINT) AS t FROM searched s JOIN positions p USING (account)
        WHERE p.open_count > 20),
c AS (SELECT l.account, l.id, CAST(l.amount * 100 AS BIGINT) AS c FROM ledger_rows l JOIN big USING (account)
      WHERE NOT l.reconciled),
one AS (SELECT c.account, count(*) AS m FROM c JOIN big USING (account) WHERE c.c = big.t GROUP BY 1),
two AS (SELECT a.account, count(*) AS m FROM c a JOIN c b ON a.account = b.account AND a.id < b.id
        JOIN big ON big.account = a.account WHERE a.c + b.c = big.t GROUP BY 1),
three AS (SELECT a.account, count(*) AS m FROM c a JOIN c b ON a.account = b.account AND a.id < b.id
          JOIN big ON big.account = a.account
          JOIN c x ON x.account = a.account AND x.id > b.id AND x.c = big.t - a.c - b.c GROUP BY 1)
SELECT big.account,
       CASE WHEN coalesce(one.m, 0) + coalesce(two.m, 0) > 0 THEN 1 WHEN coalesce(three.m, 0) > 0 THEN 2 END AS band,
       CAST(CASE WHEN coalesce(one.m, 0) + coalesce(two.m, 0) > 0 THEN coalesce(one.m, 0) + coalesce(two.m, 0)
            ELSE coalesce(three.m, 0) END AS BIGINT) AS match_count
FROM big LEFT JOIN one USING (account) LEFT JOIN two USING (account) LEFT JOIN three USING (account)
