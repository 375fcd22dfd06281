-- Distinct flagged rows per table and rule over all constraints.
WITH cols AS (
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
),
fks AS (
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
),
flagged AS (
  SELECT table_name, rule, row_id FROM cols
  UNION ALL
  SELECT 'wh_customer' AS table_name, 'duplicate_key' AS rule, CAST(x.customer_id AS VARCHAR) AS row_id FROM wh_customer x WHERE EXISTS (SELECT 1 FROM (SELECT customer_id FROM wh_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1) d WHERE x.customer_id = d.customer_id)
  UNION ALL
  SELECT 'wh_customer' AS table_name, 'duplicate_key' AS rule, CAST(x.customer_id AS VARCHAR) AS row_id FROM wh_customer x WHERE EXISTS (SELECT 1 FROM (SELECT customer_code FROM wh_customer WHERE customer_code IS NOT NULL GROUP BY customer_code HAVING COUNT(*) > 1) d WHERE x.customer_code = d.customer_code)
  UNION ALL
  SELECT 'wh_account' AS table_name, 'duplicate_key' AS rule, CAST(x.account_id AS VARCHAR) AS row_id FROM wh_account x WHERE EXISTS (SELECT 1 FROM (SELECT account_id FROM wh_account WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1) d WHERE x.account_id = d.account_id)
  UNION ALL
  SELECT 'wh_account' AS table_name, 'duplicate_key' AS rule, CAST(x.account_id AS VARCHAR) AS row_id FROM wh_account x WHERE EXISTS (SELECT 1 FROM (SELECT account_number FROM wh_account WHERE account_number IS NOT NULL GROUP BY account_number HAVING COUNT(*) > 1) d WHERE x.account_number = d.account_number)
  UNION ALL
  SELECT 'wh_branch' AS table_name, 'duplicate_key' AS rule, CAST(x.branch_id AS VARCHAR) AS row_id FROM wh_branch x WHERE EXISTS (SELECT 1 FROM (SELECT branch_id FROM wh_branch WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING COUNT(*) > 1) d WHERE x.branch_id = d.branch_id)
  UNION ALL
  SELECT 'wh_branch' AS table_name, 'duplicate_key' AS rule, CAST(x.branch_id AS VARCHAR) AS row_id FROM wh_branch x WHERE EXISTS (SELECT 1 FROM (SELECT branch_code FROM wh_branch WHERE branch_code IS NOT NULL GROUP BY branch_code HAVING COUNT(*) > 1) d WHERE x.branch_code = d.branch_code)
  UNION ALL
  SELECT 'wh_transactions' AS table_name, 'duplicate_key' AS rule, CAST(x.transaction_id AS VARCHAR) AS row_id FROM wh_transactions x WHERE EXISTS (SELECT 1 FROM (SELECT transaction_id FROM wh_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1) d WHERE x.transaction_id = d.transaction_id)
  UNION ALL
  SELECT 'wh_balances' AS table_name, 'duplicate_key' AS rule, CAST(x.snapshot_id AS VARCHAR) AS row_id FROM wh_balances x WHERE EXISTS (SELECT 1 FROM (SELECT snapshot_id FROM wh_balances WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id HAVING COUNT(*) > 1) d WHERE x.snapshot_id = d.snapshot_id)
  UNION ALL
  SELECT 'wh_balances' AS table_name, 'duplicate_key' AS rule, CAST(x.snapshot_id AS VARCHAR) AS row_id FROM wh_balances x WHERE EXISTS (SELECT 1 FROM (SELECT account_id, date_id FROM wh_balances WHERE account_id IS NOT NULL AND date_id IS NOT NULL GROUP BY account_id, date_id HAVING COUNT(*) > 1) d WHERE x.account_id = d.account_id AND x.date_id = d.date_id)
  UNION ALL
  SELECT table_name, 'foreign_key', CAST(row_id AS VARCHAR) FROM fks
  UNION ALL
  SELECT 'wh_transactions', 'zero_amount', CAST(transaction_id AS VARCHAR) FROM wh_transactions WHERE amount = 0
)
SELECT table_name, rule, COUNT(DISTINCT row_id) AS bad_rows FROM flagged GROUP BY table_name, rule
