SELECT DISTINCT order_date,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key
FROM sales_orders
