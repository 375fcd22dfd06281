-- Dense keys in account-number order, ties by account id.
SELECT account_id, row_number() OVER (ORDER BY account_number, account_id) AS surrogate_key
FROM wh_account
