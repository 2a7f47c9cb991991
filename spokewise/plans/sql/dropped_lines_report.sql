WITH /*fact*/,
flagged AS (
  SELECT CASE
    WHEN o.order_id IS NULL THEN 'order missing'
    WHEN o.order_date IS NULL THEN 'order date null'
    WHEN o.customer_id IS NULL THEN 'customer null'
    WHEN o.customer_id NOT IN (SELECT customer_id FROM known_customers) THEN 'customer unknown'
    WHEN o.store_id NOT IN (SELECT store_id FROM sales_stores) THEN 'store unknown'
    WHEN p.product_id IS NULL THEN 'product unknown'
    WHEN p.brand_id IS NULL OR p.brand_id NOT IN (SELECT brand_id FROM production_brands) THEN 'brand unknown'
    WHEN p.category_id IS NULL OR p.category_id NOT IN (SELECT category_id FROM production_categories) THEN 'category missing'
  END AS reason
  FROM current_lines l
  LEFT JOIN current_orders o ON l.order_id = o.order_id
  LEFT JOIN production_products p ON l.product_id = p.product_id
)
SELECT reason, count(*) AS lines FROM flagged WHERE reason IS NOT NULL GROUP BY reason
