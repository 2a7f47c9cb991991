WITH /*fact*/,
sold AS (SELECT DISTINCT order_id, product_id FROM fact),
n AS (SELECT product_id, count(*) AS baskets FROM sold GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
  FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
),
shares AS (
  SELECT p.*, x.baskets + y.baskets - together AS either
  FROM pairs p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = p.companion_id
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, together, together / either AS similarity
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
        CAST(together AS HUGEINT) * 1000000000000000 // either DESC, companion_id) AS rank FROM shares)
WHERE rank <= 5
