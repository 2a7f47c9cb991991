WITH /*fact*/
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       category_name, CAST(sum(sales_amount) AS DECIMAL(38,6)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
FROM fact GROUP BY 1, 2, 3
