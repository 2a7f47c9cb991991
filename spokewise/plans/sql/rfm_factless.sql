WITH /*fact*/, /*days*/
SELECT customer_id, order_date, recency, CAST(revenue_per_order AS DECIMAL(38,6)) AS revenue_per_order FROM days
