-- Every invalid export row of every file, with the first reason.
WITH parsed AS (
    SELECT e.*, regexp_extract(e.date_text,
        '^(\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$', 1) AS day_part
    FROM export_rows e
),
typed AS (
    SELECT *, CAST(CASE WHEN day_part LIKE '____-__-__' THEN try_strptime(day_part, '%Y-%m-%d')
                        WHEN day_part <> '' THEN try_strptime(day_part, '%m/%d/%Y') END AS DATE) AS d,
           CASE WHEN regexp_full_match(amount_text, '-?\d+(\.\d+)?') THEN TRY_CAST(amount_text AS DECIMAL(18,2)) END AS a
    FROM parsed
)
SELECT * FROM (
    SELECT file_name, line_no,
           CASE WHEN account IS NULL THEN 'account' WHEN d IS NULL THEN 'date' WHEN a IS NULL THEN 'amount' END AS reason,
           date_text, account, amount_text
    FROM typed
) WHERE reason IS NOT NULL
