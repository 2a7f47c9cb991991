WITH /*fact*/,
rev AS (
  SELECT category_name, product_id, CAST(sum(sales_amount) AS DECIMAL(38,6)) AS revenue
  FROM fact GROUP BY 1, 2 HAVING sum(sales_amount) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_id) AS rank
  FROM rev
)
SELECT r.category_name, CAST(r.rank AS INTEGER) AS rank, r.product_id, p.product_name, r.revenue
FROM ranked r JOIN product_lookup p ON r.product_id = p.product_id
WHERE r.rank <= 5
