-- Rows of the newest export that cannot be imported, with the first reason.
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
)
SELECT * FROM (
    SELECT p.line_no,
           CASE WHEN p.account IS NULL THEN 'account'
                WHEN t.transaction_date IS NULL THEN 'date'
                WHEN t.amount IS NULL THEN 'amount' END AS reason,
           p.date_text, p.account, p.amount_text
    FROM parsed p JOIN typed t USING (line_no)
) WHERE reason IS NOT NULL
