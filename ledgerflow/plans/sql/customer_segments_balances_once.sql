-- Customer segments with each as-of balance row counted once.
WITH per AS (
  SELECT c.customer_id, c.segment,
         COUNT(DISTINCT t.transaction_id) AS tc, SUM(t.amount) AS ta
  FROM wh_customer c
  JOIN wh_account a ON a.customer_id = c.customer_id
  LEFT JOIN wh_transactions t ON t.account_id = a.account_id
  JOIN wh_balances b ON b.account_id = a.account_id AND b.date_id = 1828
  GROUP BY c.customer_id, c.segment),
bal AS (
  SELECT a.customer_id, SUM(b.balance) AS cb
  FROM wh_account a JOIN wh_balances b ON b.account_id = a.account_id AND b.date_id = 1828
  GROUP BY a.customer_id)
SELECT segment, COUNT(*) AS customer_count,
       AVG(tc) AS avg_transactions,
       CAST(SUM(ta) AS DOUBLE) / COUNT(ta) AS avg_amount,
       CAST(SUM(cb) AS DOUBLE) / COUNT(*) AS avg_balance,
       CAST(SUM(cb) AS DECIMAL(35,2)) AS total_balance
FROM per JOIN bal ON per.customer_id = bal.customer_id
GROUP BY segment
ORDER BY total_balance DESC
