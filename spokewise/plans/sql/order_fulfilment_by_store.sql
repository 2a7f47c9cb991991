WITH current_orders AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT year(order_date) AS year, quarter(order_date) AS quarter, store_id, count(*) AS orders,
       count(*) FILTER (order_status = 4) AS completed,
       count(*) FILTER (order_status = 3) AS rejected,
       count(*) FILTER (order_status IN (1, 2)) AS open,
       count(*) FILTER (order_status = 4 AND shipped_date > required_date) AS late,
       avg(shipped_date - order_date) FILTER (order_status = 4) AS mean_days_to_ship
FROM current_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
