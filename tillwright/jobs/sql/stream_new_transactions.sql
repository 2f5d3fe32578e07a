-- Distinct valid export keys of any file that no ledger row carries, with first sighting.
WITH parsed AS (
    SELECT e.*, regexp_extract(e.date_text,
        '^(\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) AS day_part
    FROM export_rows e
),
typed AS (
    SELECT file_time, account, coalesce(original_statement, '') AS original_statement,
           CAST(CASE WHEN day_part LIKE '____-__-__' THEN try_strptime(day_part, '%Y-%m-%d')
                     WHEN day_part <> '' THEN try_strptime(day_part, '%m/%d/%Y') END AS DATE) AS transaction_date,
           CASE WHEN regexp_full_match(amount_text, '-?\d+(\.\d+)?') THEN TRY_CAST(amount_text AS DECIMAL(18,2)) END AS amount
    FROM parsed
),
valid AS (SELECT * FROM typed WHERE account IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
          AND transaction_date >= DATE '2023-01-01')
SELECT account, transaction_date, original_statement, amount, min(file_time) AS first_seen FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM ledger_rows l WHERE l.account = v.account AND l.transaction_date = v.transaction_date
    AND coalesce(l.original_statement, '') = v.original_statement AND l.amount = v.amount)
GROUP BY 1, 2, 3, 4
