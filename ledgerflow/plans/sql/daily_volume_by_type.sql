-- Count and total per day and type over all time.
WITH cal AS (SELECT CAST(d AS INTEGER) AS date_id, DATE '2019-12-30' + CAST(d AS INTEGER) AS full_date FROM range(1, 1829) r(d)), types AS (SELECT * FROM (VALUES (1, 'Deposit', 'Credit', false), (2, 'Withdrawal', 'Debit', false), (3, 'Transfer', 'Debit', true), (4, 'Payment', 'Debit', false), (5, 'Fee', 'Debit', false), (6, 'Interest', 'Credit', false)) v(type_id, type_name, category, is_fraud_risk))
SELECT cal.full_date, types.type_name,
       COUNT(*) AS transaction_count,
       CAST(SUM(t.amount) AS DECIMAL(25,2)) AS total_amount
FROM wh_transactions t
JOIN cal ON t.transaction_date_id = cal.date_id
JOIN types ON t.transaction_type_id = types.type_id
GROUP BY cal.full_date, types.type_name
ORDER BY cal.full_date, total_amount DESC
