-- A simple point per line with a type, a numeric amount and a UTC event time.
WITH j AS (
  SELECT value FROM event_lines
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
p AS (
  SELECT value->>'$.transaction_type' AS type,
         CASE WHEN regexp_full_match(COALESCE(value->>'$.amount', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(value->>'$.amount' AS DOUBLE) END AS amount,
         CASE WHEN regexp_full_match(COALESCE(value->>'$.transaction_date', ''), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
              THEN try_cast(value->>'$.transaction_date' AS TIMESTAMPTZ) END AS time
  FROM j)
SELECT 'transactions' AS measurement, type, amount, time FROM p
WHERE type IS NOT NULL AND amount IS NOT NULL AND time IS NOT NULL
