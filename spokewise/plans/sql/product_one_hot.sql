WITH /*fact*/,
sold AS (SELECT DISTINCT order_id, product_id FROM fact),
places AS (SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS position, count(*) OVER () AS width
           FROM (SELECT DISTINCT product_id FROM sold))
SELECT order_id, any_value(width) AS width, list(position ORDER BY position) AS positions
FROM sold JOIN places USING (product_id) GROUP BY order_id
