WITH /*fact*/
SELECT store_id, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       count(DISTINCT customer_id) AS customers
FROM fact GROUP BY 1, 2, 3
