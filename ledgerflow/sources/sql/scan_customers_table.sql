-- The five ETL customer columns as stored.
SELECT customer_id, full_name, email, phone, created_at FROM src_customers
