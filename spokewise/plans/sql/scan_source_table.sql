SELECT order_id, item_id, product_id, quantity, list_price, discount FROM sales_order_items
