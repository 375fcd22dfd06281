-- Customers with code, birth date and phone removed and the stored SSN masked.
SELECT customer_id, first_name, last_name,
       '***-**-' || right(ssn_encrypted, 4) AS ssn_masked,
       email, customer_since, segment, risk_level
FROM wh_customer
