-- Branch performance with each account's as-of balance rows counted once per group.
WITH j AS (
  SELECT br.branch_name, br.region, t.transaction_id, t.amount, a.customer_id, a.account_id
  FROM wh_transactions t
  JOIN wh_branch br ON t.branch_id = br.branch_id
  JOIN wh_account a ON t.account_id = a.account_id
  JOIN wh_balances b ON b.account_id = a.account_id AND b.date_id = 1828),
g AS (
  SELECT branch_name, region, COUNT(DISTINCT transaction_id) AS transaction_count,
         SUM(amount) AS total_amount, COUNT(DISTINCT customer_id) AS customer_count
  FROM j GROUP BY branch_name, region),
acc AS (SELECT DISTINCT branch_name, region, account_id FROM j),
dep AS (
  SELECT acc.branch_name, acc.region, SUM(b.balance) AS total_deposits
  FROM acc JOIN wh_balances b ON b.account_id = acc.account_id AND b.date_id = 1828
  GROUP BY acc.branch_name, acc.region)
SELECT g.branch_name, g.region, g.transaction_count,
       CAST(g.total_amount AS DECIMAL(25,2)) AS total_amount, g.customer_count,
       CAST(dep.total_deposits AS DECIMAL(25,2)) AS total_deposits
FROM g JOIN dep ON g.branch_name = dep.branch_name AND g.region IS NOT DISTINCT FROM dep.region
ORDER BY total_amount DESC
