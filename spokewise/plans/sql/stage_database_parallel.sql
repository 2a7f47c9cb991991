SELECT 'sales_orders' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys, min(order_id) AS min_key, max(order_id) AS max_key FROM sales_orders
UNION ALL
SELECT 'sales_order_items' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys, min(order_id) AS min_key, max(order_id) AS max_key FROM sales_order_items
UNION ALL
SELECT 'sales_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys, min(customer_id) AS min_key, max(customer_id) AS max_key FROM sales_customers
UNION ALL
SELECT 'sales_stores' AS table_name, count(*) AS row_count, count(DISTINCT store_id) AS distinct_keys, min(store_id) AS min_key, max(store_id) AS max_key FROM sales_stores
UNION ALL
SELECT 'sales_staffs' AS table_name, count(*) AS row_count, count(DISTINCT staff_id) AS distinct_keys, min(staff_id) AS min_key, max(staff_id) AS max_key FROM sales_staffs
UNION ALL
SELECT 'production_products' AS table_name, count(*) AS row_count, count(DISTINCT product_id) AS distinct_keys, min(product_id) AS min_key, max(product_id) AS max_key FROM production_products
UNION ALL
SELECT 'production_brands' AS table_name, count(*) AS row_count, count(DISTINCT brand_id) AS distinct_keys, min(brand_id) AS min_key, max(brand_id) AS max_key FROM production_brands
UNION ALL
SELECT 'production_categories' AS table_name, count(*) AS row_count, count(DISTINCT category_id) AS distinct_keys, min(category_id) AS min_key, max(category_id) AS max_key FROM production_categories
