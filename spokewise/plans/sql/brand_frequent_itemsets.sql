WITH /*fact*/,
bl AS (SELECT DISTINCT f.order_id AS basket, p.brand_name AS item FROM fact f JOIN product_lookup p ON f.product_id = p.product_id),
nb AS (SELECT count(DISTINCT basket) AS n FROM bl),
allsets AS (
  SELECT [t0.item] AS items, count(*) AS freq FROM bl t0 GROUP BY t0.item
  UNION ALL
  SELECT [t0.item, t1.item] AS items, count(*) AS freq FROM bl t0 JOIN bl t1 ON t1.basket = t0.basket AND t1.item > t0.item GROUP BY t0.item, t1.item
  UNION ALL
  SELECT [t0.item, t1.item, t2.item] AS items, count(*) AS freq FROM bl t0 JOIN bl t1 ON t1.basket = t0.basket AND t1.item > t0.item JOIN bl t2 ON t2.basket = t0.basket AND t2.item > t1.item GROUP BY t0.item, t1.item, t2.item
),
frequent AS (
  SELECT items, freq, n AS n_baskets, freq / n AS support
  FROM allsets CROSS JOIN nb WHERE freq * 50 >= n
)
SELECT items, freq, n_baskets, support FROM frequent
