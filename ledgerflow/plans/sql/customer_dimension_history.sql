-- Versions of each customer's cleaned details in extract order.
WITH cleaned AS (
  SELECT customer_id, row_seq, created_at, COALESCE(phone, '0000000000') AS phone,
         regexp_replace(COALESCE(full_name, 'Unknown'), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS full_name,
         regexp_replace(COALESCE(email, 'Unknown'), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS email
  FROM src_customers),
marked AS (
  SELECT *, row_number() OVER w = 1 OR (full_name, email, phone) IS DISTINCT FROM (lag(full_name) OVER w, lag(email) OVER w, lag(phone) OVER w)
            OR created_at IS DISTINCT FROM lag(created_at) OVER w AS starts
  FROM cleaned WINDOW w AS (PARTITION BY customer_id ORDER BY row_seq))
SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version, full_name, email, phone, created_at,
       row_seq AS first_row_seq, lead(row_seq) OVER v AS next_row_seq, lead(row_seq) OVER v IS NULL AS is_current
FROM marked WHERE starts WINDOW v AS (PARTITION BY customer_id ORDER BY row_seq)
