current_orders AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
current_lines AS (
  SELECT * FROM sales_order_items
  QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY product_id) = 1
),
known_customers AS (SELECT DISTINCT customer_id FROM sales_customers),
product_lookup AS (
  SELECT p.product_id, p.product_name, b.brand_name, c.category_name
  FROM production_products p
  JOIN production_brands b ON p.brand_id = b.brand_id
  JOIN production_categories c ON p.category_id = c.category_id
),
fact AS (
  SELECT l.order_id, l.item_id, o.order_date, o.customer_id, l.product_id,
         o.store_id, p.category_name, l.quantity, l.list_price, l.discount,
         CAST(CAST(l.quantity AS DECIMAL(10,0)) * l.list_price
              * (1 - l.discount * 0.01) AS DECIMAL(38,6)) AS sales_amount
  FROM current_lines l
  JOIN current_orders o ON l.order_id = o.order_id
  JOIN known_customers k ON o.customer_id = k.customer_id
  JOIN sales_stores s ON o.store_id = s.store_id
  JOIN product_lookup p ON l.product_id = p.product_id
  WHERE o.order_date IS NOT NULL
)
