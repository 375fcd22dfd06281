-- Column names already lower case: rows unchanged.
SELECT * FROM src_customers
