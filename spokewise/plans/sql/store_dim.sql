SELECT store_id, store_name, city, state FROM sales_stores
