WITH /*fact*/,
per AS (
  SELECT p.brand_name, CAST(year(f.order_date) AS INTEGER) AS year, count(*) AS lines,
         CAST(sum(f.sales_amount) AS DECIMAL(38,6)) AS revenue
  FROM fact f JOIN product_lookup p ON f.product_id = p.product_id
  GROUP BY 1, 2
)
SELECT brand_name, year, lines, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM per
