counts AS (
  SELECT 'sales_orders' AS name, count(*) AS n FROM sales_orders
  UNION ALL SELECT 'sales_order_items', count(*) FROM sales_order_items
  UNION ALL SELECT 'sales_customers', count(*) FROM sales_customers
  UNION ALL SELECT 'sales_stores', count(*) FROM sales_stores
  UNION ALL SELECT 'sales_staffs', count(*) FROM sales_staffs
  UNION ALL SELECT 'production_products', count(*) FROM production_products
  UNION ALL SELECT 'production_brands', count(*) FROM production_brands
  UNION ALL SELECT 'production_categories', count(*) FROM production_categories
)
