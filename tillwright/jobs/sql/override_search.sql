-- Every match of reviewer-requested searches up to their size limit (recursive enumeration).
-- Requests over more than 40 candidates without a size limit of at most 6 cannot be listed and are left out.
WITH RECURSIVE latest_bal AS (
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
req AS (SELECT DISTINCT o.account, o.stage, o.max_size, coalesce(o.max_size, 1000000) AS lim,
               s.balance_date, s.initial_date, CAST(s.target * 100 AS BIGINT) AS t
        FROM search_overrides o JOIN searched s USING (account)),
cand AS (
    SELECT r.account, r.stage, r.lim, l.id, CAST(l.amount * 100 AS BIGINT) AS c
    FROM req r JOIN ledger_rows l USING (account)
    WHERE NOT l.reconciled AND (
        r.stage IN ('full', 'forced', 'limited')
        OR (r.stage = 'recent' AND l.transaction_date >= r.balance_date - 5)
        OR (r.stage = 'boundary' AND (l.transaction_date >= r.balance_date - 5
            OR l.transaction_date BETWEEN r.initial_date - 3 AND r.initial_date + 3)))
),
feasible AS (
    SELECT account, stage, lim FROM cand GROUP BY account, stage, lim HAVING count(*) <= 40 OR max(lim) <= 6
),
fcand AS (SELECT c.* FROM cand c JOIN feasible USING (account, stage, lim)),
subsets(account, stage, lim, last_id, total, size, ids) AS (
    SELECT account, stage, lim, id, c, 1, [id] FROM fcand
    UNION ALL
    SELECT s.account, s.stage, s.lim, x.id, s.total + x.c, s.size + 1, list_append(s.ids, x.id)
    FROM subsets s JOIN fcand x ON x.account = s.account AND x.stage = s.stage AND x.lim = s.lim
        AND x.id > s.last_id
    WHERE s.size < s.lim
)
SELECT r.account, r.stage, r.max_size, h.size, h.ids
FROM subsets h JOIN req r ON r.account = h.account AND r.stage = h.stage AND r.lim = h.lim
WHERE h.total = r.t
