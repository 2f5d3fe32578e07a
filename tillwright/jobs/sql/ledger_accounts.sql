-- Distinct ledger accounts with their row counts.
SELECT account, count(*) AS row_count FROM ledger_rows GROUP BY account
