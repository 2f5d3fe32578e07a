-- Members of reviewers' chosen combinations looked up by id.
WITH members AS (SELECT DISTINCT account, unnest(ids) AS id FROM decisions)
SELECT m.account, m.id, l.id IS NOT NULL AS found, l.transaction_date,
       CASE WHEN l.id IS NULL THEN 'NOT FOUND' ELSE l.merchant END AS merchant, l.amount
FROM members m LEFT JOIN ledger_rows l ON l.id = m.id
