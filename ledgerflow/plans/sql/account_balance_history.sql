-- Per account and snapshot day (later load wins): balance, previous snapshot's balance, change.
WITH latest AS (
  SELECT account_id, date_id, balance
  FROM wh_balances
  WHERE account_id IS NOT NULL AND date_id BETWEEN 1 AND 1828
  QUALIFY row_number() OVER (PARTITION BY account_id, date_id ORDER BY snapshot_id DESC) = 1)
SELECT account_id, DATE '2019-12-30' + date_id AS full_date, balance,
       lag(balance) OVER (PARTITION BY account_id ORDER BY date_id) AS previous_balance,
       balance - lag(balance) OVER (PARTITION BY account_id ORDER BY date_id) AS balance_change
FROM latest
