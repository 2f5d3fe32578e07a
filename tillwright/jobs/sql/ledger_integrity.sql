-- Ledger rows breaking a settlement rule, with the first rule broken.
SELECT * FROM (
    SELECT l.id, l.account,
           CASE WHEN l.reconciled AND l.reconcile_date IS NULL THEN 'reconciled_without_date'
                WHEN NOT l.reconciled AND l.reconcile_date IS NOT NULL THEN 'open_with_date'
                WHEN l.reconcile_date < l.transaction_date THEN 'settled_before_posted'
                WHEN l.reconcile_date > c.last_reconciled_date THEN 'settled_after_checkpoint'
                WHEN l.reconciled AND c.account IS NULL THEN 'reconciled_without_checkpoint'
                WHEN l.original_statement IS NULL THEN 'null_statement' END AS problem
    FROM ledger_rows l LEFT JOIN checkpoint_rows c USING (account)
) WHERE problem IS NOT NULL
