-- First row per customer id in extract order.
SELECT * FROM src_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_seq) = 1
