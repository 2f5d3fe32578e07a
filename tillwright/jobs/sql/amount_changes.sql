-- Stale stored rows paired with new export rows of equal account, date and statement.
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
), lk AS (
    SELECT id, transaction_date, coalesce(original_statement, '') AS original_statement, amount, account,
           merchant, category, reconciled
    FROM ledger_rows
),
newrows AS (SELECT * FROM tx WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.transaction_date = tx.transaction_date
    AND lk.original_statement = tx.original_statement AND lk.amount = tx.amount AND lk.account = tx.account)),
stale AS (SELECT * FROM lk WHERE NOT EXISTS (SELECT 1 FROM tx WHERE lk.transaction_date = tx.transaction_date
    AND lk.original_statement = tx.original_statement AND lk.amount = tx.amount AND lk.account = tx.account))
SELECT s.id, n.line_no, s.amount AS old_amount, n.amount AS new_amount
FROM stale s JOIN newrows n ON s.account = n.account AND s.transaction_date = n.transaction_date
    AND s.original_statement = n.original_statement
