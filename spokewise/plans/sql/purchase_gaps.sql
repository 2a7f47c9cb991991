WITH /*fact*/,
days AS (SELECT DISTINCT customer_id, order_date FROM fact),
gaps AS (
  SELECT customer_id, order_date,
         order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
  FROM days
)
SELECT customer_id, count(*) AS purchase_days,
       CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
