-- Imported CSV rows with consecutive ids in file order and a leniently parsed creation time.
SELECT row_number() OVER (ORDER BY file_name, line_no) AS customer_id,
       NULLIF(full_name, '') AS full_name, NULLIF(email, '') AS email, NULLIF(phone, '') AS phone,
       COALESCE(
         CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END,
         CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%S') END,
         CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}') THEN try_strptime(created_at, '%Y-%m-%d') END,
         CASE WHEN regexp_full_match(created_at, '\d{2}/\d{2}/\d{4}') THEN try_strptime(created_at, '%m/%d/%Y') END
       ) AS created_at
FROM customer_csv
