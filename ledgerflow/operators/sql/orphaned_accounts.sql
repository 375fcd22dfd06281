-- Facts whose account is missing, null keys included.
SELECT COUNT(*) AS violations FROM wh_transactions t
WHERE NOT EXISTS (SELECT 1 FROM wh_account a WHERE a.account_id = t.account_id)
