-- Rows whose non-null foreign key has no parent; calendar ids 1-1828, type ids 1-6.
SELECT 'wh_account' AS table_name, a.account_id AS row_id, 'customer_id' AS column_name, a.customer_id AS value
FROM wh_account a WHERE a.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_customer c WHERE c.customer_id = a.customer_id)
UNION ALL
SELECT 'wh_transactions', t.transaction_id, 'transaction_date_id', t.transaction_date_id
FROM wh_transactions t WHERE t.transaction_date_id IS NOT NULL AND t.transaction_date_id NOT BETWEEN 1 AND 1828
UNION ALL
SELECT 'wh_transactions', t.transaction_id, 'account_id', t.account_id
FROM wh_transactions t WHERE t.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_account a WHERE a.account_id = t.account_id)
UNION ALL
SELECT 'wh_transactions', t.transaction_id, 'branch_id', t.branch_id
FROM wh_transactions t WHERE t.branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_branch b WHERE b.branch_id = t.branch_id)
UNION ALL
SELECT 'wh_transactions', t.transaction_id, 'transaction_type_id', t.transaction_type_id
FROM wh_transactions t WHERE t.transaction_type_id IS NOT NULL AND t.transaction_type_id NOT BETWEEN 1 AND 6
UNION ALL
SELECT 'wh_balances', b.snapshot_id, 'account_id', b.account_id
FROM wh_balances b WHERE b.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_account a WHERE a.account_id = b.account_id)
UNION ALL
SELECT 'wh_balances', b.snapshot_id, 'date_id', b.date_id
FROM wh_balances b WHERE b.date_id IS NOT NULL AND b.date_id NOT BETWEEN 1 AND 1828
