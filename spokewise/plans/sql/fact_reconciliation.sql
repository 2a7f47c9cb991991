WITH /*fact*/, /*days*/
SELECT (SELECT count(*) FROM sales_order_items) AS staged_lines,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, item_id FROM sales_order_items)) AS current_lines,
       (SELECT count(*) FROM fact) AS fact_lines,
       CAST((SELECT sum(sales_amount) FROM fact) AS DECIMAL(38,6)) AS fact_revenue,
       CAST((SELECT sum(monetary) FROM rfm) AS DECIMAL(38,6)) AS rfm_monetary,
       (SELECT sum(sales_amount) FROM fact) = (SELECT sum(monetary) FROM rfm) AS matches
