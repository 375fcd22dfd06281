-- The balance of every single day from an account's first snapshot on, averaged by month.
WITH snapshots AS (
  SELECT account_id, date_id, arg_max(balance, snapshot_id) AS balance
  FROM wh_balances WHERE account_id IS NOT NULL AND date_id BETWEEN 1 AND 1828 GROUP BY ALL),
posted AS (
  SELECT account_id, transaction_date_id AS date_id, CASE WHEN transaction_type_id IN (1, 6) THEN amount ELSE -amount END AS flow
  FROM (SELECT DISTINCT transaction_id, account_id, transaction_date_id, transaction_type_id, amount FROM wh_transactions)
  WHERE account_id IS NOT NULL AND transaction_date_id BETWEEN 1 AND 1828 AND transaction_type_id BETWEEN 1 AND 6),
days AS (
  SELECT account_id, unnest(range(min(date_id), 1829)) AS date_id FROM snapshots GROUP BY account_id),
flows AS (SELECT account_id, date_id, SUM(flow) AS flow FROM posted GROUP BY ALL),
running AS (
  SELECT d.account_id, d.date_id, s.balance, COALESCE(f.flow, 0) AS flow, COUNT(s.balance) OVER w AS stretch
  FROM days d LEFT JOIN snapshots s USING (account_id, date_id) LEFT JOIN flows f USING (account_id, date_id)
  WINDOW w AS (PARTITION BY d.account_id ORDER BY d.date_id)),
daily AS (
  SELECT account_id, DATE '2019-12-30' + CAST(date_id AS INTEGER) AS full_date,
         SUM(CASE WHEN balance IS NULL THEN flow ELSE balance END) OVER (PARTITION BY account_id, stretch ORDER BY date_id) AS balance
  FROM running)
SELECT account_id, CAST(date_trunc('month', full_date) AS DATE) AS month_start, CAST(COUNT(*) AS INTEGER) AS days,
       CAST(SUM(balance) AS DOUBLE) / COUNT(*) AS avg_balance, MIN(balance) AS lowest_balance, CAST(COUNT(*) FILTER (balance < 0) AS INTEGER) AS overdrawn_days
FROM daily GROUP BY ALL
