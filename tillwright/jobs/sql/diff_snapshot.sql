-- Full comparison of the newest export with the ledger on the import key.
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
)
SELECT CASE WHEN tx.line_no IS NOT NULL AND lk.id IS NOT NULL THEN 'matched'
            WHEN tx.line_no IS NOT NULL THEN 'new' ELSE 'stale' END AS class,
       tx.line_no, lk.id,
       coalesce(tx.transaction_date, lk.transaction_date) AS transaction_date,
       coalesce(tx.original_statement, lk.original_statement) AS original_statement,
       coalesce(tx.amount, lk.amount) AS amount,
       coalesce(tx.account, lk.account) AS account,
       coalesce(tx.merchant, lk.merchant) AS merchant
FROM tx FULL OUTER JOIN lk ON tx.transaction_date = lk.transaction_date
    AND tx.original_statement = lk.original_statement AND tx.amount = lk.amount AND tx.account = lk.account
