WITH /*fact*/,
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS q FROM fact),
firsts AS (SELECT customer_id, min(q) AS cohort_start FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_start, count(*) AS cohort_size FROM firsts GROUP BY cohort_start)
SELECT f.cohort_start,
       CAST((year(a.q) - year(f.cohort_start)) * 4 + quarter(a.q) - quarter(f.cohort_start) AS INTEGER) AS quarters_since,
       count(*) AS active_customers, s.cohort_size
FROM active a JOIN firsts f ON a.customer_id = f.customer_id
JOIN sizes s ON s.cohort_start = f.cohort_start
GROUP BY 1, 2, s.cohort_size
