WITH /*fact*/
SELECT category_name, count(*) AS lines,
       CAST(sum(CAST(quantity AS DECIMAL(10,0)) * list_price) AS DECIMAL(38,6)) AS gross,
       CAST(sum(sales_amount) AS DECIMAL(38,6)) AS net,
       CAST(sum(CAST(quantity AS DECIMAL(10,0)) * list_price) - sum(sales_amount) AS DECIMAL(38,6)) AS discount_given
FROM fact
WHERE quantity IS NOT NULL AND list_price IS NOT NULL AND discount IS NOT NULL
GROUP BY category_name
