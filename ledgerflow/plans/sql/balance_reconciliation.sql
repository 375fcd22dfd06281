-- Each snapshot against the one before it and the transactions between them, by a range join.
WITH snapshots AS (
  SELECT account_id, date_id, arg_max(balance, snapshot_id) AS balance
  FROM wh_balances WHERE account_id IS NOT NULL AND date_id BETWEEN 1 AND 1828 GROUP BY ALL),
posted AS (
  SELECT account_id, transaction_date_id AS date_id, CASE WHEN transaction_type_id IN (1, 6) THEN amount ELSE -amount END AS flow
  FROM (SELECT DISTINCT transaction_id, account_id, transaction_date_id, transaction_type_id, amount FROM wh_transactions)
  WHERE account_id IS NOT NULL AND transaction_date_id BETWEEN 1 AND 1828 AND transaction_type_id BETWEEN 1 AND 6),
pairs AS (
  SELECT account_id, date_id, balance, lag(date_id) OVER w AS opened, lag(balance) OVER w AS opening
  FROM snapshots WINDOW w AS (PARTITION BY account_id ORDER BY date_id)),
explained AS (
  SELECT p.account_id, p.opened, p.date_id, p.opening, p.balance, COALESCE(SUM(t.flow), 0) AS flow
  FROM pairs p LEFT JOIN posted t ON t.account_id = p.account_id AND t.date_id > p.opened AND t.date_id <= p.date_id
  WHERE p.opened IS NOT NULL GROUP BY ALL)
SELECT account_id, DATE '2019-12-30' + opened AS opening_date, DATE '2019-12-30' + date_id AS closing_date,
       opening AS opening_balance, balance AS closing_balance, flow AS net_flow, balance - opening - flow AS difference
FROM explained WHERE balance - opening - flow <> 0
