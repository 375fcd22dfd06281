-- Facts with a null date key.
SELECT COUNT(*) AS violations FROM wh_transactions WHERE transaction_date_id IS NULL
