-- Per branch and day: credits (Deposit, Interest), debits (other known types), net flow.
SELECT b.branch_code, DATE '2019-12-30' + t.transaction_date_id AS full_date,
       COUNT(*) AS transaction_count,
       CAST(SUM(CASE WHEN t.transaction_type_id IN (1, 6) THEN t.amount ELSE 0 END) AS DECIMAL(25,2)) AS credits,
       CAST(SUM(CASE WHEN t.transaction_type_id IN (2, 3, 4, 5) THEN t.amount ELSE 0 END) AS DECIMAL(25,2)) AS debits,
       CAST(SUM(CASE WHEN t.transaction_type_id IN (1, 6) THEN t.amount ELSE -t.amount END) AS DECIMAL(25,2)) AS net_flow
FROM wh_transactions t
JOIN wh_branch b ON t.branch_id = b.branch_id
WHERE t.transaction_date_id BETWEEN 1 AND 1828 AND t.transaction_type_id BETWEEN 1 AND 6
GROUP BY b.branch_code, t.transaction_date_id
