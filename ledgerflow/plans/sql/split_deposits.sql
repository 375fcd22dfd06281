-- Small deposits of each customer's deposit days and the two days before them.
WITH deposits AS (
  SELECT DISTINCT t.transaction_id, a.customer_id, t.account_id, t.transaction_date_id AS date_id, t.amount
  FROM wh_transactions t JOIN wh_account a USING (account_id)
  WHERE t.transaction_type_id = 1 AND t.amount > 0 AND t.amount <= 10000 AND a.customer_id IS NOT NULL AND t.transaction_date_id BETWEEN 1 AND 1828)
SELECT d.customer_id, DATE '2019-12-30' + d.date_id AS full_date, COUNT(*) AS deposit_count,
       COUNT(DISTINCT s.account_id) AS account_count, SUM(s.amount) AS total_amount
FROM (SELECT DISTINCT customer_id, date_id FROM deposits) d
JOIN deposits s ON s.customer_id = d.customer_id AND s.date_id BETWEEN d.date_id - 2 AND d.date_id
GROUP BY ALL HAVING SUM(s.amount) > 10000
