-- Five-year calendar up to 2024-12-31, Sunday = 0.
SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_id,
       CAST(d AS DATE) AS full_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend,
       false AS is_holiday
FROM generate_series(DATE '2019-12-31', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
