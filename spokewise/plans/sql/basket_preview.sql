WITH /*fact*/
SELECT order_id, list_sort(list(DISTINCT category_name)) AS items
FROM fact WHERE category_name IS NOT NULL GROUP BY order_id
ORDER BY order_id LIMIT 5
