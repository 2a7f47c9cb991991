WITH /*fact*/,
per AS (SELECT product_id, count(*) AS est_lines FROM fact GROUP BY product_id)
SELECT product_id, est_lines FROM per
WHERE est_lines * 100 >= (SELECT count(*) FROM fact)
