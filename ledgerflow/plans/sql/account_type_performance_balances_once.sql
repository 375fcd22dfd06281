-- Account type performance with each balance row counted once.
WITH cal AS (SELECT CAST(d AS INTEGER) AS date_id, DATE '2019-12-30' + CAST(d AS INTEGER) AS full_date FROM range(1, 1829) r(d)),
base AS (
  SELECT b.snapshot_id, b.account_id, b.date_id, b.balance, a.account_type,
         CAST(year(cal.full_date) AS INTEGER) AS year, CAST(month(cal.full_date) AS INTEGER) AS month
  FROM wh_balances b
  JOIN cal ON b.date_id = cal.date_id
  JOIN wh_account a ON b.account_id = a.account_id
  WHERE cal.full_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND a.close_date IS NULL),
tx AS (
  SELECT base.year, base.month, base.account_type,
         COUNT(DISTINCT base.account_id) AS active_accounts,
         COUNT(DISTINCT t.transaction_id) AS transaction_count,
         SUM(t.amount) AS total_amount
  FROM base LEFT JOIN wh_transactions t
    ON t.account_id = base.account_id AND t.transaction_date_id = base.date_id
  GROUP BY 1, 2, 3),
bal AS (SELECT year, month, account_type, SUM(balance) AS total_balance FROM base GROUP BY 1, 2, 3)
SELECT tx.year, tx.month, tx.account_type, tx.active_accounts, tx.transaction_count,
       CAST(tx.total_amount AS DECIMAL(25,2)) AS total_amount,
       CAST(bal.total_balance AS DECIMAL(25,2)) AS total_balance
FROM tx JOIN bal ON tx.year = bal.year AND tx.month = bal.month
  AND tx.account_type IS NOT DISTINCT FROM bal.account_type
ORDER BY year, month, total_amount DESC NULLS FIRST
