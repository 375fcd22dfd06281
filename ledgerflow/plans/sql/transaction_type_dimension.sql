-- The six fixed transaction types.
SELECT * FROM (VALUES
  (1, 'DEP', 'Deposit', 'Credit', false),
  (2, 'WDL', 'Withdrawal', 'Debit', false),
  (3, 'TRF', 'Transfer', 'Debit', true),
  (4, 'PMT', 'Payment', 'Debit', false),
  (5, 'FEE', 'Fee', 'Debit', false),
  (6, 'INT', 'Interest', 'Credit', false)
) v(transaction_type_id, type_code, type_name, category, is_fraud_risk)
