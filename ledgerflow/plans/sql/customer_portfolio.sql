-- Top 100 customers by as-of balance over all accounts, closed ones included.
SELECT c.customer_id,
       c.last_name || ', ' || c.first_name AS customer_name,
       c.segment,
       COUNT(DISTINCT a.account_id) AS account_count,
       CAST(SUM(b.balance) AS DECIMAL(25,2)) AS total_balance
FROM wh_customer c
JOIN wh_account a ON a.customer_id = c.customer_id
JOIN wh_balances b ON b.account_id = a.account_id AND b.date_id = 1828
GROUP BY c.customer_id, c.first_name, c.last_name, c.segment
ORDER BY total_balance DESC, c.customer_id
LIMIT 100
