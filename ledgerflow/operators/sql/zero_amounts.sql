-- Facts whose amount is zero.
SELECT transaction_id, amount FROM wh_transactions WHERE amount = 0
