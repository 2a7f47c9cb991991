WITH /*fact*/
SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(quarter(f.order_date) AS INTEGER) AS quarter,
       o.staff_id, s.first_name, s.last_name, s.store_id AS home_store_id,
       count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers,
       CAST(sum(f.sales_amount) AS DECIMAL(38,6)) AS revenue
FROM fact f JOIN current_orders o ON f.order_id = o.order_id
LEFT JOIN sales_staffs s ON o.staff_id = s.staff_id
GROUP BY 1, 2, o.staff_id, s.first_name, s.last_name, s.store_id
