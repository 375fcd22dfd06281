-- Balance rows below zero over all dates.
SELECT COUNT(*) AS violations FROM wh_balances WHERE balance < 0
