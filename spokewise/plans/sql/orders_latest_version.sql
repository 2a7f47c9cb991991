WITH versions AS (
  SELECT order_id, count(DISTINCT updated_at) AS versions
  FROM sales_orders GROUP BY order_id
), latest AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT l.order_id, l.customer_id, l.order_status, l.order_date, l.required_date,
       l.shipped_date, l.store_id, l.staff_id, l.updated_at, v.versions
FROM latest l JOIN versions v ON l.order_id = v.order_id
