WITH pairs AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, customer_id
  FROM sales_customers WHERE email IS NOT NULL
)
SELECT email_key, list_sort(list(customer_id)) AS customer_ids, count(*) AS n_customers
FROM pairs GROUP BY email_key HAVING count(*) >= 2
