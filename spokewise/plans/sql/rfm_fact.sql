WITH /*fact*/, /*days*/
SELECT customer_id, min_recency, frequency, CAST(monetary AS DECIMAL(38,6)) AS monetary,
       r_score, f_score, m_score, rfm_score, customer_segment
FROM rfm
