-- Import counts with repeated identical rows counted as separate occurrences.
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
m AS (SELECT transaction_date, original_statement, amount, account, count(*) AS m FROM tx GROUP BY ALL),
n AS (SELECT transaction_date, original_statement, amount, account, count(*) AS n FROM lk GROUP BY ALL),
k AS (SELECT coalesce(m.m, 0) AS m, coalesce(n.n, 0) AS n FROM m FULL OUTER JOIN n USING (transaction_date, original_statement, amount, account))
SELECT CAST(sum(m - least(m, n)) AS BIGINT) AS new_rows, CAST(sum(least(m, n)) AS BIGINT) AS matched_rows,
       CAST(sum(n - least(m, n)) AS BIGINT) AS stale_rows FROM k
