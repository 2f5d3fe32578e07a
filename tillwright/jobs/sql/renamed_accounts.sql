-- Accounts whose vanished rows the export lists, otherwise equal, under another name.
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
, moved AS (
    SELECT DISTINCT lk.id, lk.account AS stored_account, tx.account AS export_account, lk.amount
    FROM lk JOIN tx USING (transaction_date, original_statement, amount)
    WHERE original_statement <> '' AND lk.account <> tx.account
      AND NOT EXISTS (SELECT 1 FROM tx own WHERE own.transaction_date = lk.transaction_date AND own.amount = lk.amount
                      AND own.original_statement = lk.original_statement AND own.account = lk.account)
      AND NOT EXISTS (SELECT 1 FROM lk old WHERE old.transaction_date = tx.transaction_date AND old.amount = tx.amount
                      AND old.original_statement = tx.original_statement AND old.account = tx.account)
)
SELECT stored_account, export_account, count(*) AS moved_count, CAST(sum(amount) AS DECIMAL(18,2)) AS moved_total,
       (SELECT count(*) FROM ledger_rows l WHERE l.account = stored_account) AS stored_count,
       stored_account IN (SELECT account FROM tx) AS still_listed
FROM moved GROUP BY stored_account, export_account
