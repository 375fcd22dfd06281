-- Every uploaded CSV row as text.
SELECT * FROM customer_csv
