-- The three registered rules run at 2025-01-01 00:00:00.
WITH counts AS (
  SELECT 1 AS check_id, 'Missing Transaction Dates' AS check_name, 'CRITICAL' AS severity,
         (SELECT COUNT(*) FROM wh_transactions WHERE transaction_date_id IS NULL) AS violations
  UNION ALL
  SELECT 2, 'Negative Balances', 'HIGH', (SELECT COUNT(*) FROM wh_balances WHERE balance < 0)
  UNION ALL
  SELECT 3, 'Orphaned Account References', 'HIGH',
         (SELECT COUNT(*) FROM wh_transactions t WHERE NOT EXISTS (SELECT 1 FROM wh_account a WHERE a.account_id = t.account_id)))
SELECT CAST(check_id AS INTEGER) AS check_id, check_name, severity, violations,
       violations = 0 AS last_result, TIMESTAMP '2025-01-01 00:00:00' AS last_run
FROM counts
