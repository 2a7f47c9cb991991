wcounts AS (
  SELECT 'time_dim' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT order_date FROM sales_orders)) AS row_count
  UNION ALL SELECT 'customer_dim', (SELECT count(DISTINCT customer_id) FROM sales_customers)
  UNION ALL SELECT 'product_dim', (SELECT count(*) FROM production_products p
                                   JOIN production_brands b ON p.brand_id = b.brand_id
                                   JOIN production_categories c ON p.category_id = c.category_id)
  UNION ALL SELECT 'store_dim', (SELECT count(*) FROM sales_stores)
  UNION ALL SELECT 'sales_fact', (SELECT count(*) FROM fact)
  UNION ALL SELECT 'rfm_factless', (SELECT count(*) FROM (SELECT DISTINCT customer_id, order_date FROM fact))
  UNION ALL SELECT 'rfm_fact', (SELECT count(DISTINCT customer_id) FROM fact)
)
