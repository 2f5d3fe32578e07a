-- Stored rows sharing an import key.
SELECT account, transaction_date, coalesce(original_statement, '') AS original_statement, amount,
       count(*) AS row_count, list_sort(list(id)) AS ids
FROM ledger_rows GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
