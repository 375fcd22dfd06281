-- NOT NULL and maximum-length violations, one row per row and rule.
SELECT 'wh_customer' AS table_name, CAST(customer_id AS VARCHAR) AS row_id, 'customer_code' AS column_name, 'not_null' AS rule FROM wh_customer WHERE customer_code IS NULL
UNION ALL
SELECT 'wh_customer', CAST(customer_id AS VARCHAR), 'customer_code', 'too_long' FROM wh_customer WHERE length(customer_code) > 20
UNION ALL
SELECT 'wh_customer', CAST(customer_id AS VARCHAR), 'first_name', 'too_long' FROM wh_customer WHERE length(first_name) > 100
UNION ALL
SELECT 'wh_customer', CAST(customer_id AS VARCHAR), 'last_name', 'too_long' FROM wh_customer WHERE length(last_name) > 100
UNION ALL
SELECT 'wh_customer', CAST(customer_id AS VARCHAR), 'ssn_encrypted', 'too_long' FROM wh_customer WHERE length(ssn_encrypted) > 256
UNION ALL
SELECT 'wh_customer', CAST(customer_id AS VARCHAR), 'email', 'too_long' FROM wh_customer WHERE length(email) > 100
UNION ALL
SELECT 'wh_customer', CAST(customer_id AS VARCHAR), 'phone', 'too_long' FROM wh_customer WHERE length(phone) > 20
UNION ALL
SELECT 'wh_customer', CAST(customer_id AS VARCHAR), 'segment', 'too_long' FROM wh_customer WHERE length(segment) > 50
UNION ALL
SELECT 'wh_customer', CAST(customer_id AS VARCHAR), 'risk_level', 'too_long' FROM wh_customer WHERE length(risk_level) > 20
UNION ALL
SELECT 'wh_account' AS table_name, CAST(account_id AS VARCHAR) AS row_id, 'account_number' AS column_name, 'not_null' AS rule FROM wh_account WHERE account_number IS NULL
UNION ALL
SELECT 'wh_account' AS table_name, CAST(account_id AS VARCHAR) AS row_id, 'account_type' AS column_name, 'not_null' AS rule FROM wh_account WHERE account_type IS NULL
UNION ALL
SELECT 'wh_account' AS table_name, CAST(account_id AS VARCHAR) AS row_id, 'open_date' AS column_name, 'not_null' AS rule FROM wh_account WHERE open_date IS NULL
UNION ALL
SELECT 'wh_account', CAST(account_id AS VARCHAR), 'account_number', 'too_long' FROM wh_account WHERE length(account_number) > 20
UNION ALL
SELECT 'wh_account', CAST(account_id AS VARCHAR), 'account_type', 'too_long' FROM wh_account WHERE length(account_type) > 50
UNION ALL
SELECT 'wh_account', CAST(account_id AS VARCHAR), 'status', 'too_long' FROM wh_account WHERE length(status) > 20
UNION ALL
SELECT 'wh_branch' AS table_name, CAST(branch_id AS VARCHAR) AS row_id, 'branch_code' AS column_name, 'not_null' AS rule FROM wh_branch WHERE branch_code IS NULL
UNION ALL
SELECT 'wh_branch' AS table_name, CAST(branch_id AS VARCHAR) AS row_id, 'branch_name' AS column_name, 'not_null' AS rule FROM wh_branch WHERE branch_name IS NULL
UNION ALL
SELECT 'wh_branch', CAST(branch_id AS VARCHAR), 'branch_code', 'too_long' FROM wh_branch WHERE length(branch_code) > 10
UNION ALL
SELECT 'wh_branch', CAST(branch_id AS VARCHAR), 'branch_name', 'too_long' FROM wh_branch WHERE length(branch_name) > 100
UNION ALL
SELECT 'wh_branch', CAST(branch_id AS VARCHAR), 'address', 'too_long' FROM wh_branch WHERE length(address) > 200
UNION ALL
SELECT 'wh_branch', CAST(branch_id AS VARCHAR), 'city', 'too_long' FROM wh_branch WHERE length(city) > 100
UNION ALL
SELECT 'wh_branch', CAST(branch_id AS VARCHAR), 'state', 'too_long' FROM wh_branch WHERE length(state) > 50
UNION ALL
SELECT 'wh_branch', CAST(branch_id AS VARCHAR), 'zip_code', 'too_long' FROM wh_branch WHERE length(zip_code) > 20
UNION ALL
SELECT 'wh_branch', CAST(branch_id AS VARCHAR), 'region', 'too_long' FROM wh_branch WHERE length(region) > 50
UNION ALL
SELECT 'wh_transactions' AS table_name, CAST(transaction_id AS VARCHAR) AS row_id, 'amount' AS column_name, 'not_null' AS rule FROM wh_transactions WHERE amount IS NULL
UNION ALL
SELECT 'wh_transactions', CAST(transaction_id AS VARCHAR), 'reference_number', 'too_long' FROM wh_transactions WHERE length(reference_number) > 50
UNION ALL
SELECT 'wh_balances' AS table_name, CAST(snapshot_id AS VARCHAR) AS row_id, 'balance' AS column_name, 'not_null' AS rule FROM wh_balances WHERE balance IS NULL
UNION ALL
SELECT 'wh_balances', CAST(snapshot_id AS VARCHAR), 'status', 'too_long' FROM wh_balances WHERE length(status) > 20
