WITH /*fact*/, /*days*/
SELECT customer_segment, count(*) AS customers,
       CAST(sum(monetary) AS DECIMAL(38,6)) AS monetary,
       avg(frequency) AS avg_frequency
FROM rfm GROUP BY customer_segment
