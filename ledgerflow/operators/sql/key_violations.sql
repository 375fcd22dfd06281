-- Key values held by more than one row, per primary-key or unique constraint.
SELECT 'wh_customer' AS table_name, 'customer_id' AS key_columns, CAST(customer_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM wh_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_customer' AS table_name, 'customer_code' AS key_columns, CAST(customer_code AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM wh_customer WHERE customer_code IS NOT NULL GROUP BY customer_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_account' AS table_name, 'account_id' AS key_columns, CAST(account_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM wh_account WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_account' AS table_name, 'account_number' AS key_columns, CAST(account_number AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM wh_account WHERE account_number IS NOT NULL GROUP BY account_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_branch' AS table_name, 'branch_id' AS key_columns, CAST(branch_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM wh_branch WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_branch' AS table_name, 'branch_code' AS key_columns, CAST(branch_code AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM wh_branch WHERE branch_code IS NOT NULL GROUP BY branch_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_transactions' AS table_name, 'transaction_id' AS key_columns, CAST(transaction_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM wh_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_balances' AS table_name, 'snapshot_id' AS key_columns, CAST(snapshot_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM wh_balances WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'wh_balances' AS table_name, 'account_id,date_id' AS key_columns, CAST(account_id AS VARCHAR) || '|' || CAST(date_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM wh_balances WHERE account_id IS NOT NULL AND date_id IS NOT NULL GROUP BY account_id, date_id HAVING COUNT(*) > 1
