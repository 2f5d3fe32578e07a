-- Checkpointed ledger accounts whose latest balance is older than the checkpoint.
WITH lb AS (SELECT account, max(balance_date) AS balance_date FROM balance_rows WHERE balance IS NOT NULL GROUP BY account)
SELECT c.account, c.last_reconciled_date, lb.balance_date
FROM checkpoint_rows c JOIN lb USING (account)
WHERE c.account IN (SELECT account FROM ledger_rows) AND lb.balance_date < c.last_reconciled_date
