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
),
splits AS (
  SELECT z.items AS z, z.freq AS freq_z, z.n_baskets, m.mask
  FROM frequent z
  JOIN (SELECT range AS mask FROM range(1, 1 << 12)) m
    ON m.mask < (1 << len(z.items)) - 1
  WHERE len(z.items) >= 2
),
halves AS (
  SELECT list_filter(z, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(z, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequents,
         freq_z, n_baskets
  FROM splits
),
rules AS (
  SELECT h.antecedents, h.consequents, h.freq_z, x.freq AS freq_x, y.freq AS freq_y, h.n_baskets
  FROM halves h
  JOIN frequent x ON x.items = h.antecedents
  JOIN frequent y ON y.items = h.consequents
  WHERE h.freq_z * 10 >= x.freq * 1
)
SELECT antecedents, consequents, freq_z / n_baskets AS support,
       freq_z / freq_x AS confidence,
       (freq_z * n_baskets) / (freq_x * freq_y) AS lift
FROM rules
