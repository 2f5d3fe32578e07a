-- The ledger after importing the newest export with sub-account renames and fresh ids.
WITH latest AS (
    SELECT file_name FROM export_rows GROUP BY file_name
    ORDER BY max(file_time) DESC, file_name DESC LIMIT 1
),
parsed AS (
    SELECT e.*, regexp_extract(e.date_text,
        '^(\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) AS day_part
    FROM export_rows e JOIN latest USING (file_name)
),
typed AS (
    SELECT line_no,
           CAST(CASE WHEN day_part LIKE '____-__-__' THEN try_strptime(day_part, '%Y-%m-%d')
                     WHEN day_part <> '' THEN try_strptime(day_part, '%m/%d/%Y') END AS DATE) AS transaction_date,
           merchant, category, account,
           coalesce(original_statement, '') AS original_statement,
           CASE WHEN regexp_full_match(amount_text, '-?\d+(\.\d+)?')
                THEN TRY_CAST(amount_text AS DECIMAL(18,2)) END AS amount
    FROM parsed
),
tx AS (
    SELECT * FROM typed
    WHERE account IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
      AND transaction_date >= DATE '2023-01-01'
),
rules AS (SELECT DISTINCT child_pattern, parent_pattern FROM rollup_rules),
names AS (SELECT DISTINCT account FROM tx),
parents AS (
    SELECT r.child_pattern, r.parent_pattern, min(n.account) AS parent
    FROM rules r JOIN names n ON contains(lower(n.account), lower(r.parent_pattern)) GROUP BY 1, 2
),
mapping AS (
    SELECT n.account AS child, min(p.parent) AS parent
    FROM parents p JOIN names n ON contains(lower(n.account), lower(p.child_pattern)) GROUP BY 1
),
remapped AS (
    SELECT tx.line_no, tx.transaction_date, tx.merchant, tx.category, coalesce(m.parent, tx.account) AS account,
           tx.original_statement, tx.amount
    FROM tx LEFT JOIN mapping m ON m.child = tx.account
),
fresh AS (
    SELECT r.* FROM remapped r WHERE NOT EXISTS (
        SELECT 1 FROM ledger_rows l WHERE l.transaction_date = r.transaction_date
          AND coalesce(l.original_statement, '') = r.original_statement AND l.amount = r.amount AND l.account = r.account)
)
SELECT * FROM ledger_rows
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ledger_rows)
         + row_number() OVER (ORDER BY transaction_date, original_statement COLLATE "binary", amount,
                                       account COLLATE "binary", line_no) AS id,
       transaction_date, merchant, category, account, original_statement, amount,
       false AS reconciled, CAST(NULL AS DATE) AS import_date, CAST(NULL AS DATE) AS reconcile_date
FROM fresh
