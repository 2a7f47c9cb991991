WITH numbered AS (
  SELECT i.*, row_number() OVER (
           PARTITION BY i.order_id, i.item_id, i.product_id, i.quantity, i.list_price, i.discount) AS copy_no
  FROM sales_order_items i
),
flagged AS (
  SELECT order_id, item_id, product_id, quantity, list_price, discount, CASE
    WHEN copy_no > 1 THEN 'repeated row'
    WHEN quantity IS NULL THEN 'null quantity'
    WHEN list_price IS NULL THEN 'null list_price'
    WHEN discount IS NULL THEN 'null discount'
    WHEN order_id NOT IN (SELECT order_id FROM sales_orders) THEN 'unknown order'
    WHEN product_id NOT IN (SELECT product_id FROM production_products) THEN 'unknown product'
  END AS reason
  FROM numbered
)
SELECT * FROM flagged WHERE reason IS NOT NULL
