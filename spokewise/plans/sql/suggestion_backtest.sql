WITH /*fact*/,
cut AS (SELECT date_trunc('quarter', max(order_date)) AS day FROM fact),
past AS (SELECT * FROM fact WHERE order_date < (SELECT day FROM cut)),
recent AS (SELECT * FROM fact WHERE order_date >= (SELECT day FROM cut)),
bl AS (SELECT DISTINCT order_id AS basket, category_name AS item FROM past WHERE category_name IS NOT NULL),
nb AS (SELECT count(DISTINCT basket) AS n FROM bl),
allsets AS (
  SELECT [t0.item] AS items, count(*) AS freq FROM bl t0 GROUP BY t0.item
  UNION ALL
  SELECT [t0.item, t1.item] AS items, count(*) AS freq FROM bl t0 JOIN bl t1 ON t1.basket = t0.basket AND t1.item > t0.item GROUP BY t0.item, t1.item
  UNION ALL
  SELECT [t0.item, t1.item, t2.item] AS items, count(*) AS freq FROM bl t0 JOIN bl t1 ON t1.basket = t0.basket AND t1.item > t0.item JOIN bl t2 ON t2.basket = t0.basket AND t2.item > t1.item GROUP BY t0.item, t1.item, t2.item
  UNION ALL
  SELECT [t0.item, t1.item, t2.item, t3.item] AS items, count(*) AS freq FROM bl t0 JOIN bl t1 ON t1.basket = t0.basket AND t1.item > t0.item JOIN bl t2 ON t2.basket = t0.basket AND t2.item > t1.item JOIN bl t3 ON t3.basket = t0.basket AND t3.item > t2.item GROUP BY t0.item, t1.item, t2.item, t3.item
),
frequent AS (
  SELECT items, freq, n AS n_baskets, freq / n AS support
  FROM allsets CROSS JOIN nb WHERE freq * 10 >= n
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
  WHERE h.freq_z * 5 >= x.freq * 1
),
strong AS (SELECT antecedents, consequents, freq_z / freq_x AS confidence FROM rules
           WHERE freq_z * n_baskets > freq_x * freq_y),
bought AS (SELECT customer_id, list(DISTINCT category_name) AS b FROM past
           WHERE category_name IS NOT NULL GROUP BY customer_id),
cand AS (
  SELECT c.customer_id, u.item AS category_name, max(s.confidence) AS score
  FROM bought c JOIN strong s ON list_has_all(c.b, s.antecedents)
  CROSS JOIN LATERAL (SELECT unnest(s.consequents) AS item) u
  WHERE NOT list_contains(c.b, u.item)
  GROUP BY c.customer_id, u.item
),
suggested AS (
  SELECT customer_id, category_name FROM cand
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, category_name) <= 3
),
chances AS (
  SELECT p.customer_id, c.category_name,
         (p.customer_id, c.category_name) IN (SELECT (customer_id, category_name) FROM suggested) AS told,
         (p.customer_id, c.category_name) IN (SELECT (customer_id, category_name) FROM recent) AS bought
  FROM (SELECT customer_id FROM past INTERSECT SELECT customer_id FROM recent) p
  CROSS JOIN (SELECT DISTINCT category_name FROM past) c
  WHERE (p.customer_id, c.category_name) NOT IN (SELECT (customer_id, category_name) FROM past)
)
SELECT category_name, count(*) FILTER (told) AS suggested, count(*) FILTER (told AND bought) AS suggested_bought,
       suggested_bought / nullif(suggested, 0) AS suggested_rate,
       count(*) FILTER (NOT told) AS others, count(*) FILTER (NOT told AND bought) AS others_bought,
       others_bought / nullif(others, 0) AS others_rate
FROM chances GROUP BY category_name
