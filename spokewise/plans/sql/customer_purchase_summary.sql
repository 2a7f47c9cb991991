WITH /*fact*/,
per AS (
  SELECT customer_id, min(order_date) AS first_purchase, max(order_date) AS last_purchase,
         count(DISTINCT order_id) AS orders, count(DISTINCT order_date) AS purchase_days,
         count(*) AS lines, sum(sales_amount) AS revenue
  FROM fact GROUP BY customer_id
)
SELECT c.customer_id, p.first_purchase, p.last_purchase,
       coalesce(p.orders, 0) AS orders, coalesce(p.purchase_days, 0) AS purchase_days,
       coalesce(p.lines, 0) AS lines,
       CAST(CASE WHEN p.lines IS NULL THEN 0 ELSE p.revenue END AS DECIMAL(38,6)) AS revenue
FROM (SELECT DISTINCT customer_id FROM sales_customers) c
LEFT JOIN per p ON c.customer_id = p.customer_id
