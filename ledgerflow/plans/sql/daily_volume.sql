-- Daily count, total and average over 2023, on a five-year calendar ending 2024-12-31.
WITH cal AS (SELECT CAST(d AS INTEGER) AS date_id, DATE '2019-12-30' + CAST(d AS INTEGER) AS full_date FROM range(1, 1829) r(d))
SELECT cal.full_date,
       COUNT(*) AS transaction_count,
       CAST(SUM(t.amount) AS DECIMAL(25,2)) AS total_amount,
       CAST(SUM(t.amount) AS DOUBLE) / COUNT(*) AS avg_amount
FROM wh_transactions t
JOIN cal ON t.transaction_date_id = cal.date_id
WHERE cal.full_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY cal.full_date
ORDER BY cal.full_date
