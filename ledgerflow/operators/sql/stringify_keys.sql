-- Customer id as decimal text.
SELECT CAST(customer_id AS VARCHAR) AS customer_id, full_name, email, phone, created_at, row_seq FROM src_customers
