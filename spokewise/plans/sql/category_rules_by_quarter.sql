WITH /*fact*/,
sl AS (SELECT DISTINCT CAST(quarter(f.order_date) AS INTEGER) AS season, f.order_id AS basket,
              f.category_name AS item
       FROM fact f WHERE f.category_name IS NOT NULL),
nb AS (SELECT season, count(DISTINCT basket) AS n FROM sl GROUP BY season),
allsets AS (
  SELECT t0.season, [t0.item] AS items, count(*) AS freq FROM sl t0 GROUP BY t0.season, t0.item
  UNION ALL
  SELECT t0.season, [t0.item, t1.item] AS items, count(*) AS freq FROM sl t0 JOIN sl t1 ON t1.basket = t0.basket AND t1.item > t0.item GROUP BY t0.season, t0.item, t1.item
  UNION ALL
  SELECT t0.season, [t0.item, t1.item, t2.item] AS items, count(*) AS freq FROM sl t0 JOIN sl t1 ON t1.basket = t0.basket AND t1.item > t0.item JOIN sl t2 ON t2.basket = t0.basket AND t2.item > t1.item GROUP BY t0.season, t0.item, t1.item, t2.item
  UNION ALL
  SELECT t0.season, [t0.item, t1.item, t2.item, t3.item] AS items, count(*) AS freq FROM sl t0 JOIN sl t1 ON t1.basket = t0.basket AND t1.item > t0.item JOIN sl t2 ON t2.basket = t0.basket AND t2.item > t1.item JOIN sl t3 ON t3.basket = t0.basket AND t3.item > t2.item GROUP BY t0.season, t0.item, t1.item, t2.item, t3.item
),
frequent AS (SELECT a.season, a.items, a.freq, nb.n AS n_baskets FROM allsets a JOIN nb ON a.season = nb.season
             WHERE a.freq * 10 >= nb.n),
splits AS (
  SELECT z.season, z.items AS z, z.freq AS freq_z, z.n_baskets, m.mask
  FROM frequent z JOIN (SELECT range AS mask FROM range(1, 1 << 12)) m
    ON m.mask < (1 << len(z.items)) - 1
  WHERE len(z.items) >= 2
),
halves AS (
  SELECT season, list_filter(z, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(z, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequents, freq_z, n_baskets
  FROM splits
),
rules AS (
  SELECT h.season, h.antecedents, h.consequents, h.freq_z, x.freq AS freq_x, y.freq AS freq_y, h.n_baskets
  FROM halves h
  JOIN frequent x ON x.season = h.season AND x.items = h.antecedents
  JOIN frequent y ON y.season = h.season AND y.items = h.consequents
  WHERE h.freq_z * 5 >= x.freq
)
SELECT season AS quarter, antecedents, consequents, freq_z / n_baskets AS support, freq_z / freq_x AS confidence,
       (freq_z * n_baskets) / (freq_x * freq_y) AS lift
FROM rules
