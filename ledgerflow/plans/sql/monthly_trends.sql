-- Monthly count and total per type in 2022-2023 with a running total per type.
WITH cal AS (SELECT CAST(d AS INTEGER) AS date_id, DATE '2019-12-30' + CAST(d AS INTEGER) AS full_date FROM range(1, 1829) r(d)), types AS (SELECT * FROM (VALUES (1, 'Deposit', 'Credit', false), (2, 'Withdrawal', 'Debit', false), (3, 'Transfer', 'Debit', true), (4, 'Payment', 'Debit', false), (5, 'Fee', 'Debit', false), (6, 'Interest', 'Credit', false)) v(type_id, type_name, category, is_fraud_risk)),
m AS (
  SELECT CAST(year(cal.full_date) AS INTEGER) AS year, CAST(month(cal.full_date) AS INTEGER) AS month,
         types.type_name, COUNT(*) AS transaction_count, SUM(t.amount) AS total_amount
  FROM wh_transactions t
  JOIN cal ON t.transaction_date_id = cal.date_id
  JOIN types ON t.transaction_type_id = types.type_id
  WHERE cal.full_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
  GROUP BY 1, 2, 3)
SELECT year, month, type_name, transaction_count,
       CAST(total_amount AS DECIMAL(25,2)) AS total_amount,
       CAST(SUM(total_amount) OVER (PARTITION BY type_name ORDER BY year, month) AS DECIMAL(35,2)) AS running_total
FROM m
ORDER BY year, month, total_amount DESC
