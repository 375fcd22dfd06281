-- Distinct customers in each trailing span, counted anew for every branch and day.
WITH active AS (
  SELECT DISTINCT t.branch_id, t.transaction_date_id AS date_id, a.customer_id
  FROM wh_transactions t JOIN wh_account a USING (account_id) JOIN wh_branch b ON b.branch_id = t.branch_id
  WHERE t.transaction_date_id BETWEEN 1 AND 1828 AND a.customer_id IS NOT NULL),
days AS (SELECT branch_id, unnest(range(min(date_id), 1829)) AS date_id FROM active GROUP BY branch_id)
SELECT d.branch_id, DATE '2019-12-30' + CAST(d.date_id AS INTEGER) AS full_date,
       COUNT(DISTINCT a.customer_id) FILTER (a.date_id = d.date_id) AS active_1,
       COUNT(DISTINCT a.customer_id) FILTER (a.date_id > d.date_id - 7) AS active_7,
       COUNT(DISTINCT a.customer_id) FILTER (a.date_id > d.date_id - 30) AS active_30,
       COUNT(DISTINCT a.customer_id) AS active_90
FROM days d LEFT JOIN active a ON a.branch_id = d.branch_id AND a.date_id <= d.date_id AND a.date_id > d.date_id - 90
GROUP BY ALL
