-- The fact table read back: every row as stored.
SELECT * FROM wh_transactions
