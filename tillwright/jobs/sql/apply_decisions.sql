-- Ledger after applying valid reviewer decisions.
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
acct AS (SELECT account, count(DISTINCT ids) AS arrays, min(ids) AS ids FROM decisions GROUP BY account),
mem AS (SELECT a.account, unnest(a.ids) AS id FROM acct a),
mem_stats AS (
    SELECT m.account,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ledger_rows l
               WHERE l.id = m.id AND l.account = m.account AND NOT l.reconciled)) AS not_open,
           sum((SELECT l.amount FROM ledger_rows l WHERE l.id = m.id AND l.account = m.account AND NOT l.reconciled))
               AS total
    FROM mem m GROUP BY m.account
),
checks AS (
    SELECT a.account, p.discrepancy, a.arrays, a.ids, coalesce(ms.not_open, 0) AS not_open,
           coalesce(ms.total, 0) AS total,
           EXISTS (SELECT 1 FROM mem m WHERE m.account = a.account
                   AND NOT EXISTS (SELECT 1 FROM decisions d WHERE d.account = a.account AND d.id = m.id))
           OR EXISTS (SELECT 1 FROM decisions d WHERE d.account = a.account AND NOT list_contains(a.ids, d.id))
               AS missing,
           EXISTS (SELECT 1 FROM decisions d WHERE d.account = a.account GROUP BY d.id
                   HAVING count(DISTINCT d.action) > 1) AS conflicting
    FROM acct a LEFT JOIN positions p USING (account) LEFT JOIN mem_stats ms USING (account)
),
validation AS (
    SELECT account,
           CASE WHEN discrepancy IS NULL OR discrepancy = 0 THEN 'no_discrepancy'
                WHEN arrays > 1 THEN 'several_combinations'
                WHEN len(list_distinct(ids)) < len(ids) THEN 'repeated_id'
                WHEN not_open > 0 THEN 'not_open'
                WHEN total <> -discrepancy THEN 'wrong_sum'
                WHEN missing THEN 'missing_member'
                WHEN conflicting THEN 'conflicting_action' END AS reason,
           CAST(len(ids) AS INTEGER) AS members
    FROM checks
),
valid AS (SELECT v.account, p.balance_date FROM validation v JOIN positions p USING (account) WHERE v.reason IS NULL),
acts AS (
    SELECT DISTINCT d.id,
           CASE WHEN lower(d.action) IN ('d', 'del', 'delete') THEN 'delete'
                WHEN lower(d.action) IN ('r', 'rec', 'reconcile') THEN 'reconcile' ELSE 'exclude' END AS act
    FROM decisions d JOIN valid USING (account)
)
SELECT l.id, l.transaction_date, l.merchant, l.category, l.account, l.original_statement, l.amount,
       CASE WHEN v.account IS NOT NULL AND NOT l.reconciled AND coalesce(a.act, 'reconcile') = 'reconcile'
            THEN true ELSE l.reconciled END AS reconciled,
       l.import_date,
       CASE WHEN v.account IS NOT NULL AND NOT l.reconciled AND coalesce(a.act, 'reconcile') = 'reconcile'
            THEN v.balance_date ELSE l.reconcile_date END AS reconcile_date
FROM ledger_rows l LEFT JOIN valid v USING (account) LEFT JOIN acts a ON a.id = l.id
WHERE coalesce(a.act, '') <> 'delete' OR v.account IS NULL
