WITH /*fact*/,
bounds AS (SELECT CAST(date_trunc('quarter', min(order_date)) AS DATE) AS lo,
                  CAST(date_trunc('quarter', max(order_date)) AS DATE) AS hi FROM fact),
ends AS (
  SELECT CAST(q + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS as_of
  FROM bounds, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 3 MONTH)) AS q)
),
cut AS (SELECT e.as_of, f.* FROM ends e JOIN fact f ON f.order_date <= e.as_of),
anchor AS (SELECT as_of, max(order_date) AS d FROM cut GROUP BY as_of),
days AS (
  SELECT c.as_of, c.customer_id, c.order_date,
         (year(a.d) - year(c.order_date)) * 12 + month(a.d) - month(c.order_date) AS recency,
         sum(c.sales_amount) AS revenue
  FROM cut c JOIN anchor a ON c.as_of = a.as_of
  GROUP BY c.as_of, c.customer_id, c.order_date, a.d
),
metrics AS (
  SELECT as_of, customer_id, CAST(min(recency) AS INTEGER) AS min_recency, count(*) AS frequency,
         sum(revenue) AS monetary
  FROM days GROUP BY as_of, customer_id
),
scored AS (
  SELECT *,
    CAST(ntile(4) OVER (PARTITION BY as_of ORDER BY min_recency DESC, customer_id) AS INTEGER) AS r_score,
    CAST(ntile(4) OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
    CAST(ntile(4) OVER (PARTITION BY as_of ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
  FROM metrics
)
SELECT as_of, customer_id, min_recency, frequency, CAST(monetary AS DECIMAL(38,6)) AS monetary,
       r_score, f_score, m_score,
       CASE WHEN r_score = 1 THEN 'Lost' WHEN r_score = 2 THEN 'Could be lost'
            WHEN f_score = 1 THEN 'New Customer' WHEN f_score = 2 THEN 'Normal'
            WHEN m_score >= 3 THEN 'Special Customer' ELSE 'Loyal Customer' END AS customer_segment
FROM scored
