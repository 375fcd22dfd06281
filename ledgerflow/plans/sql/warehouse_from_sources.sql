-- Loadable transaction documents, one per reference number, with the dimensions found for them.
WITH parsed AS (
  SELECT *, coalesce(transaction_id, _id) AS reference_number,
         CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trim(amount) AS DECIMAL(15,2)) END AS cents,
         CAST(try_cast(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN timestamp
                            WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN timestamp || '+00:00'
                       END AS TIMESTAMPTZ) AS DATE) AS day
  FROM txn_docs
), loaded AS (
  SELECT * FROM parsed
  WHERE cents <> 0 AND day BETWEEN DATE '2019-12-31' AND DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY reference_number ORDER BY _id) = 1
), owners AS (
  SELECT account_number, arg_min(customer_id, _id) AS customer_code
  FROM loaded
  WHERE customer_id IN (SELECT CAST(customer_id AS VARCHAR) FROM src_customers)
  GROUP BY account_number
)
SELECT reference_number, day AS full_date, account_number, customer_code,
       CASE WHEN transaction_type IN ('Deposit', 'Withdrawal', 'Transfer', 'Payment', 'Fee', 'Interest') THEN transaction_type END AS type_name,
       cents AS amount, branch.name AS branch_name
FROM loaded LEFT JOIN owners USING (account_number)
