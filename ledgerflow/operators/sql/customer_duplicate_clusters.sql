-- Connected groups of customer rows sharing an id, a trimmed lower-case email or 7+ phone digits.
WITH RECURSIVE keys AS (
  SELECT row_seq, 'id:' || CAST(customer_id AS VARCHAR) AS key FROM src_customers
  UNION ALL
  SELECT row_seq, 'email:' || lower(regexp_replace(email, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
  FROM src_customers
  WHERE email IS NOT NULL
    AND regexp_replace(email, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
  UNION ALL
  SELECT row_seq, 'phone:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM src_customers
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7),
edges AS (SELECT DISTINCT a.row_seq AS src, b.row_seq AS dst FROM keys a JOIN keys b ON a.key = b.key),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS row_seq, min(dst) AS cluster_id FROM reach GROUP BY src
