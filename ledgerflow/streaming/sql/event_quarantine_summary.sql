-- Rejected distinct lines per producer and reason.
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
  FROM distinct_lines)
SELECT split_part(file_path, '/', 2) AS producer, reason, COUNT(*) AS line_count
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2
