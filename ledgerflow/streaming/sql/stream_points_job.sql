-- The distinct line-protocol lines of all detail points.
WITH classified AS (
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
  FROM event_lines),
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
         value->>'$.location_country' AS location_country,
         value->>'$.transaction_date' AS transaction_date_text
  FROM classified WHERE reason IS NULL)
SELECT DISTINCT 'finance_transaction_data' || COALESCE(',account_id=' || regexp_replace(account_id, '([,= ])', '\\\1', 'g'), '') || COALESCE(',branch=' || regexp_replace(branch, '([,= ])', '\\\1', 'g'), '') || COALESCE(',currency=' || regexp_replace(currency, '([,= ])', '\\\1', 'g'), '') || COALESCE(',transaction_id=' || regexp_replace(transaction_id, '([,= ])', '\\\1', 'g'), '') || COALESCE(',transaction_type=' || regexp_replace(transaction_type, '([,= ])', '\\\1', 'g'), '') || ' ' || concat_ws(',', 'amount=' || CAST(amount AS VARCHAR), 'transaction_date=' || '"' || regexp_replace(transaction_date_text, '(["\\])', '\\\1', 'g') || '"', 'description=' || '"' || regexp_replace(description, '(["\\])', '\\\1', 'g') || '"', 'customer_age=' || CAST(customer_age AS VARCHAR) || 'i', 'customer_gender=' || '"' || regexp_replace(customer_gender, '(["\\])', '\\\1', 'g') || '"', 'account_balance=' || CAST(account_balance AS VARCHAR), 'transaction_channel=' || '"' || regexp_replace(transaction_channel, '(["\\])', '\\\1', 'g') || '"', 'transaction_status=' || '"' || regexp_replace(transaction_status, '(["\\])', '\\\1', 'g') || '"', 'merchant_id=' || '"' || regexp_replace(COALESCE(merchant_id, 'None'), '(["\\])', '\\\1', 'g') || '"', 'location_city=' || '"' || regexp_replace(location_city, '(["\\])', '\\\1', 'g') || '"', 'location_country=' || '"' || regexp_replace(location_country, '(["\\])', '\\\1', 'g') || '"') || ' ' || CAST(epoch_us(transaction_date) * 1000 AS VARCHAR) AS line FROM events
