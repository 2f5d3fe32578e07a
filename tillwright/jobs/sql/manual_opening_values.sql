-- Typed openings parsed after removing dollar signs, commas and outer white space.
SELECT account, balance_date, balance_text,
       CASE WHEN regexp_full_match(trim(replace(replace(balance_text, '$', ''), ',', ''), E' \t\n\r'), '-?\d+(\.\d{1,2})?')
            THEN CAST(trim(replace(replace(balance_text, '$', ''), ',', ''), E' \t\n\r') AS DECIMAL(18,2)) END AS value
FROM manual_openings
