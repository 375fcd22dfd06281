-- Synthetic credit/debit direction per document.
WITH parsed AS (
  SELECT _id,
         COALESCE(transaction_id, _id) AS transaction_id,
         COALESCE(customer_id, '') AS customer_id,
         CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(amount) AS DOUBLE)
              WHEN regexp_full_match(lower(trim(amount)), '[+-]?inf(inity)?')
                THEN CASE WHEN trim(amount) LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
         END AS amount,
         CASE WHEN right(md5('ledgerflow' || _id), 1) IN ('0', '2', '4', '6', '8', 'a', 'c', 'e')
              THEN 'credit' ELSE 'debit' END AS transaction_type,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(timestamp AS TIMESTAMPTZ)
              WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_cast(timestamp || '+00:00' AS TIMESTAMPTZ)
         END AS ts
  FROM txn_docs),
clean AS (SELECT * FROM parsed WHERE amount IS NOT NULL AND ts IS NOT NULL),
dates AS (
  SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, row_number() OVER (ORDER BY first_id) AS date_id
  FROM (SELECT CAST(ts AS DATE) AS d, min(_id) AS first_id FROM clean GROUP BY 1))
SELECT _id, transaction_type FROM parsed
