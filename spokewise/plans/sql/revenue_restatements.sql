WITH refreshes AS (
  SELECT CAST(unnest(generate_series(date_trunc('quarter', min(updated_at)) + INTERVAL 3 MONTH,
                                     date_trunc('quarter', max(updated_at)) + INTERVAL 3 MONTH,
                                     INTERVAL 3 MONTH)) AS DATE) AS refresh_date
  FROM sales_orders
),
seen AS (
  SELECT r.refresh_date, o.*
  FROM refreshes r JOIN sales_orders o ON o.updated_at < r.refresh_date
  QUALIFY row_number() OVER (PARTITION BY r.refresh_date, o.order_id ORDER BY o.updated_at DESC) = 1
),
lines AS (
  SELECT order_id, item_id, any_value(CAST(CAST(quantity AS DECIMAL(10,0)) * l.list_price
         * (1 - discount * 0.01) AS DECIMAL(38,6))) AS amount
  FROM sales_order_items l
  JOIN production_products p ON l.product_id = p.product_id
  JOIN production_brands b ON p.brand_id = b.brand_id
  JOIN production_categories c ON p.category_id = c.category_id
  GROUP BY order_id, item_id
),
quarters AS (SELECT DISTINCT CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start
             FROM sales_orders WHERE order_date IS NOT NULL),
reported AS (
  SELECT refresh_date, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start,
         count(DISTINCT s.order_id) AS orders, coalesce(sum(amount), 0) AS revenue
  FROM seen s JOIN lines l ON s.order_id = l.order_id
  WHERE order_date IS NOT NULL AND store_id IN (SELECT store_id FROM sales_stores)
    AND customer_id IN (SELECT customer_id FROM sales_customers)
  GROUP BY ALL
),
filled AS (
  SELECT refresh_date, quarter_start, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
  FROM refreshes CROSS JOIN quarters LEFT JOIN reported USING (refresh_date, quarter_start)
),
compared AS (
  SELECT *, lag(orders, 1, 0) OVER w AS prev_orders, lag(revenue, 1, 0) OVER w AS prev_revenue
  FROM filled WINDOW w AS (PARTITION BY quarter_start ORDER BY refresh_date)
)
SELECT refresh_date, quarter_start, orders, CAST(revenue AS DECIMAL(38,6)) AS revenue,
       prev_orders, CAST(prev_revenue AS DECIMAL(38,6)) AS prev_revenue
FROM compared WHERE orders <> prev_orders OR revenue <> prev_revenue
