WITH /*fact*/
SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(quarter(f.order_date) AS INTEGER) AS quarter,
       f.store_id, s.store_name, count(*) AS lines, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.customer_id) AS customers, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.sales_amount) AS DECIMAL(38,6)) AS revenue
FROM fact f JOIN sales_stores s ON f.store_id = s.store_id
GROUP BY 1, 2, f.store_id, s.store_name
