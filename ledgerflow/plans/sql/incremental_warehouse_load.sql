-- Valid facts counted in the month they were processed in, with running totals per summary row.
WITH accepted AS (
  SELECT DISTINCT t.*
  FROM wh_transactions t
  WHERE t.amount <> 0
    AND coalesce(length(t.reference_number), 0) <= 50
    AND t.transaction_date_id BETWEEN 1 AND 1828
    AND t.transaction_type_id BETWEEN 1 AND 6
    AND (t.account_id IS NULL OR t.account_id IN (SELECT account_id FROM wh_account))
    AND (t.branch_id IS NULL OR t.branch_id IN (SELECT branch_id FROM wh_branch))
), added AS (
  SELECT CAST(date_trunc('month', processed_at) AS DATE) AS load_month,
         DATE '2019-12-30' + transaction_date_id AS day,
         ['Deposit', 'Withdrawal', 'Transfer', 'Payment', 'Fee', 'Interest'][transaction_type_id] AS type_name,
         amount
  FROM accepted
), per_load AS (
  SELECT load_month, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, type_name,
         count(*) AS added_count, sum(amount) AS added_amount
  FROM added
  GROUP BY ALL
)
SELECT load_month, year, month, type_name, added_count,
       CAST(sum(added_count) OVER loads AS BIGINT) AS transaction_count,
       CAST(sum(added_amount) OVER loads AS DECIMAL(25,2)) AS total_amount
FROM per_load
WINDOW loads AS (PARTITION BY year, month, type_name ORDER BY load_month NULLS FIRST)
