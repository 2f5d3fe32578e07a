-- Recent-stage match counts for accounts with at most 20 recent candidates.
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
open_rows AS (
    SELECT l.account, l.id, l.transaction_date, CAST(l.amount * 100 AS BIGINT) AS c
    FROM ledger_rows l JOIN searched s USING (account) WHERE NOT l.reconciled
),
staged AS (
    SELECT o.account, 'recent' AS stage, o.id, o.c FROM open_rows o JOIN searched s USING (account)
    WHERE o.transaction_date >= s.balance_date - 5
    UNION ALL
    SELECT o.account, 'boundary', o.id, o.c FROM open_rows o JOIN searched s USING (account)
    WHERE o.transaction_date >= s.balance_date - 5
       OR o.transaction_date BETWEEN s.initial_date - 3 AND s.initial_date + 3
    UNION ALL
    SELECT account, 'full', id, c FROM open_rows
),
stage_n AS (SELECT account, stage, count(*) AS n FROM staged GROUP BY 1, 2),
small AS (SELECT s.* FROM staged s JOIN stage_n USING (account, stage) WHERE n <= 20),
subsets(account, stage, last_id, total, size, ids) AS (
    SELECT account, stage, id, c, 1, [id] FROM small
    UNION ALL
    SELECT s.account, s.stage, x.id, s.total + x.c, s.size + 1, list_append(s.ids, x.id)
    FROM subsets s JOIN small x ON x.account = s.account AND x.stage = s.stage AND x.id > s.last_id
),
hits AS (
    SELECT h.account, h.stage, h.size, h.ids FROM subsets h JOIN searched t USING (account)
    WHERE h.total = CAST(t.target * 100 AS BIGINT)
),
stage_counts AS (
    SELECT s.account, st.stage, coalesce(n.n, 0) AS n,
           (SELECT count(*) FROM hits h WHERE h.account = s.account AND h.stage = st.stage) AS matches
    FROM searched s CROSS JOIN (VALUES ('recent'), ('boundary'), ('full')) st(stage)
    LEFT JOIN stage_n n ON n.account = s.account AND n.stage = st.stage
    UNION ALL
    SELECT s.account, 'exact', NULL,
           (SELECT count(*) FROM ledger_rows l WHERE l.account = s.account AND NOT l.reconciled AND l.amount = s.target)
    FROM searched s
),
judged AS (
    SELECT c.*, (r.account IS NOT NULL) AS rejected,
           CASE c.stage WHEN 'recent' THEN 1 WHEN 'exact' THEN 2 WHEN 'boundary' THEN 3 ELSE 4 END AS ord,
           (c.stage = 'exact' OR c.n <= 20) AS searchable
    FROM stage_counts c LEFT JOIN (SELECT DISTINCT account, stage FROM rejections) r USING (account, stage)
),
winner AS (
    SELECT account, arg_min(stage, ord) AS stage, arg_min(matches, ord) AS matches FROM judged
    WHERE NOT rejected AND searchable AND matches > 0 GROUP BY account
),
over AS (SELECT DISTINCT account FROM judged WHERE stage = 'full' AND NOT rejected AND NOT searchable),
outcomes AS (
    SELECT p.account,
           CASE WHEN p.initial_balance IS NULL THEN 'needs_opening'
                WHEN p.online_balance IS NULL THEN 'no_balance'
                WHEN p.discrepancy = 0 THEN 'balanced'
                WHEN w.stage = 'recent' AND w.matches = 1 THEN 'pending'
                WHEN w.stage IS NOT NULL THEN 'needs_review'
                WHEN o.account IS NOT NULL THEN 'over_budget'
                ELSE 'unresolved' END AS status,
           CASE WHEN p.discrepancy <> 0 THEN w.stage END AS stage,
           CASE WHEN p.discrepancy <> 0 AND w.stage IS NOT NULL THEN w.matches ELSE 0 END AS match_count
    FROM positions p LEFT JOIN winner w USING (account) LEFT JOIN over o USING (account)
)
SELECT s.account, coalesce(n.n, 0) AS candidate_count, CAST(count(h.ids) AS BIGINT) AS match_count,
       CASE WHEN count(h.ids) = 0 THEN 'none' WHEN count(h.ids) = 1 THEN 'one' ELSE 'several' END AS verdict
FROM searched s LEFT JOIN stage_n n ON n.account = s.account AND n.stage = 'recent'
LEFT JOIN hits h ON h.account = s.account AND h.stage = 'recent'
WHERE coalesce(n.n, 0) <= 20
GROUP BY s.account, n.n
