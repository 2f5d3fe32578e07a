-- The newest transactions*.csv file and its row count.
SELECT file_name, max(file_time) AS file_time, count(*) AS rows FROM export_rows
WHERE starts_with(file_name, 'transactions') AND ends_with(file_name, '.csv')
GROUP BY file_name ORDER BY max(file_time) DESC, file_name DESC LIMIT 1
