WITH /*fact*/,
lines AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS year, s.state, f.category_name,
         f.order_id, f.sales_amount
  FROM fact f JOIN sales_stores s ON f.store_id = s.store_id
)
SELECT CASE grouping(year, state, category_name)
         WHEN 0 THEN 'year, state, category' WHEN 1 THEN 'year, state'
         WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, state, category_name,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS revenue, count(*) AS lines,
       count(DISTINCT order_id) AS orders
FROM lines
GROUP BY ROLLUP (year, state, category_name)
