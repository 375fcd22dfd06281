-- One readable row per fully joinable transaction.
WITH cal AS (SELECT CAST(d AS INTEGER) AS date_id, DATE '2019-12-30' + CAST(d AS INTEGER) AS full_date FROM range(1, 1829) r(d)), types AS (SELECT * FROM (VALUES (1, 'Deposit', 'Credit', false), (2, 'Withdrawal', 'Debit', false), (3, 'Transfer', 'Debit', true), (4, 'Payment', 'Debit', false), (5, 'Fee', 'Debit', false), (6, 'Interest', 'Credit', false)) v(type_id, type_name, category, is_fraud_risk))
SELECT cal.full_date, a.account_number,
       c.last_name || ', ' || c.first_name AS customer_name,
       types.type_name, t.amount, t.balance_after, br.branch_name
FROM wh_transactions t
JOIN cal ON t.transaction_date_id = cal.date_id
JOIN wh_account a ON t.account_id = a.account_id
JOIN wh_customer c ON a.customer_id = c.customer_id
JOIN types ON t.transaction_type_id = types.type_id
JOIN wh_branch br ON t.branch_id = br.branch_id
