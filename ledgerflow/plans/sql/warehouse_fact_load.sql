-- Valid facts, one copy per transaction id.
SELECT DISTINCT t.*
FROM wh_transactions t
WHERE t.amount <> 0
  AND (t.reference_number IS NULL OR length(t.reference_number) <= 50)
  AND (t.transaction_date_id IS NULL OR t.transaction_date_id BETWEEN 1 AND 1828)
  AND (t.account_id IS NULL OR EXISTS (SELECT 1 FROM wh_account a WHERE a.account_id = t.account_id))
  AND (t.branch_id IS NULL OR EXISTS (SELECT 1 FROM wh_branch b WHERE b.branch_id = t.branch_id))
  AND (t.transaction_type_id IS NULL OR t.transaction_type_id BETWEEN 1 AND 6)
