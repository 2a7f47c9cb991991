WITH /*fact*/
SELECT order_id, item_id, order_date, customer_id, product_id, store_id,
       category_name, quantity, list_price, discount, CAST(CAST(quantity AS DECIMAL(10,0)) * list_price * (1 - discount)
            AS DECIMAL(38,6)) AS sales_amount
FROM fact
