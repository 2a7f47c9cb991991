WITH /*fact*/,
per_order AS (
  SELECT store_id, CAST(year(order_date) AS INTEGER) AS year, order_id, count(*) AS lines,
         count(DISTINCT category_name) AS categories
  FROM fact GROUP BY 1, 2, 3
)
SELECT store_id, year, lines, categories, count(*) AS orders FROM per_order GROUP BY 1, 2, 3, 4
