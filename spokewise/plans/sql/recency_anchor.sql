WITH /*fact*/
SELECT max(order_date) AS anchor_date FROM fact
