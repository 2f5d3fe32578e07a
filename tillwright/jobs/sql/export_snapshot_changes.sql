-- Keys whose row count differs between the two newest exports, over the older one's dates.
WITH files AS (
    SELECT file_name, row_number() OVER (ORDER BY max(file_time) DESC, file_name DESC) AS rk
    FROM export_rows GROUP BY file_name
),
parsed AS (
    SELECT f.rk, e.*, regexp_extract(e.date_text,
        '^(\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) AS day_part
    FROM export_rows e JOIN files f USING (file_name) WHERE f.rk <= 2
),
typed AS (
    SELECT rk, account,
           CAST(CASE WHEN day_part LIKE '____-__-__' THEN try_strptime(day_part, '%Y-%m-%d')
                     WHEN day_part <> '' THEN try_strptime(day_part, '%m/%d/%Y') END AS DATE) AS transaction_date,
           coalesce(original_statement, '') AS original_statement,
           CASE WHEN regexp_full_match(amount_text, '-?\d+(\.\d+)?') THEN TRY_CAST(amount_text AS DECIMAL(18,2)) END AS amount
    FROM parsed
),
valid AS (SELECT * FROM typed WHERE account IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL),
bounds AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM valid WHERE rk = 2),
inside AS (SELECT v.* FROM valid v, bounds b WHERE v.transaction_date BETWEEN b.lo AND b.hi),
counts AS (
    SELECT account, transaction_date, original_statement, amount,
           count(*) FILTER (WHERE rk = 2) AS old_count, count(*) FILTER (WHERE rk = 1) AS new_count
    FROM inside GROUP BY ALL
)
SELECT * FROM counts WHERE old_count <> new_count
