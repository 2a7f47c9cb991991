anchor AS (SELECT max(order_date) AS d FROM fact),
days AS (
  SELECT f.customer_id, f.order_date,
         CAST((year(a.d) - year(f.order_date)) * 12 + month(a.d) - month(f.order_date) AS INTEGER) AS recency,
         sum(f.sales_amount) AS revenue_per_order
  FROM fact f CROSS JOIN anchor a
  GROUP BY f.customer_id, f.order_date, a.d
),
metrics AS (
  SELECT customer_id, min(recency) AS min_recency, count(*) AS frequency,
         sum(revenue_per_order) AS monetary
  FROM days GROUP BY customer_id
),
scored AS (
  SELECT *,
    CAST(ntile(4) OVER (ORDER BY min_recency DESC, customer_id) AS INTEGER) AS r_score,
    CAST(ntile(4) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
    CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
  FROM metrics
),
rfm AS (
  SELECT customer_id, min_recency, frequency, monetary, r_score, f_score, m_score,
    CAST(r_score AS VARCHAR) || '-' || CAST(f_score AS VARCHAR) || '-' || CAST(m_score AS VARCHAR) AS rfm_score,
    CASE WHEN r_score = 1 THEN 'Lost'
         WHEN r_score = 2 THEN 'Could be lost'
         WHEN f_score = 1 THEN 'New Customer'
         WHEN f_score = 2 THEN 'Normal'
         WHEN m_score >= 3 THEN 'Special Customer'
         ELSE 'Loyal Customer' END AS customer_segment
  FROM scored
)
