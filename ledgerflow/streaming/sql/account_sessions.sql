-- Events of an account less than 30 minutes apart, over distinct lines.
WITH distinct_lines AS (
  SELECT file_path, line_no, arg_min(value, arrived_at) AS value, min(arrived_at) AS arrived_at
  FROM event_lines GROUP BY file_path, line_no),
classified AS (
  SELECT *,
    CASE WHEN value IS NULL OR regexp_full_match(value, '\s*') THEN 'empty'
         WHEN NOT json_valid(value) THEN 'malformed'
         WHEN json_type(value) <> 'OBJECT' THEN 'malformed'
         WHEN len(list_filter(['transaction_id', 'account_id', 'transaction_type', 'amount', 'currency', 'transaction_date', 'description', 'branch', 'customer_age', 'customer_gender', 'account_balance', 'transaction_channel', 'transaction_status', 'merchant_id', 'location_city', 'location_country'], lambda k: NOT list_contains(json_keys(value), k))) > 0 THEN 'missing_key'
         WHEN NOT (json_type(value, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   OR (json_type(value, '$.amount') = 'VARCHAR' AND regexp_full_match(value->>'$.amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
           OR json_type(value, '$.customer_age') NOT IN ('UBIGINT', 'BIGINT')
           OR NOT regexp_full_match(COALESCE(value->>'$.transaction_date', ''), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
           OR try_cast(value->>'$.transaction_date' AS TIMESTAMPTZ) IS NULL THEN 'bad_value'
    END AS reason
  FROM distinct_lines),
events AS (
  SELECT file_path, line_no, arrived_at,
         value->>'$.transaction_id' AS transaction_id,
         value->>'$.account_id' AS account_id,
         value->>'$.transaction_type' AS transaction_type,
         CAST(value->>'$.amount' AS DOUBLE) AS amount,
         value->>'$.currency' AS currency,
         CAST(value->>'$.transaction_date' AS TIMESTAMPTZ) AS transaction_date,
         value->>'$.description' AS description,
         value->>'$.branch' AS branch,
         CAST(value->>'$.customer_age' AS INTEGER) AS customer_age,
         value->>'$.customer_gender' AS customer_gender,
         TRY_CAST(value->>'$.account_balance' AS DOUBLE) AS account_balance,
         value->>'$.transaction_channel' AS transaction_channel,
         value->>'$.transaction_status' AS transaction_status,
         value->>'$.merchant_id' AS merchant_id,
         value->>'$.location_city' AS location_city,
         value->>'$.location_country' AS location_country
  FROM classified WHERE reason IS NULL),
marked AS (
  SELECT *, coalesce(transaction_date - lag(transaction_date) OVER arrivals >= INTERVAL 30 MINUTE, true) AS begins
  FROM events WINDOW arrivals AS (PARTITION BY account_id ORDER BY transaction_date, file_path, line_no)),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY account_id ORDER BY transaction_date, file_path, line_no) AS session
  FROM marked)
SELECT account_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end, count(*) AS event_count,
       count(*) FILTER (transaction_status = 'failed') AS failed_count, count(DISTINCT location_country) AS country_count
FROM numbered GROUP BY account_id, session
