WITH versions AS (SELECT DISTINCT order_id, updated_at, store_id, order_date FROM sales_orders),
late AS (
  SELECT store_id,
         CAST(date_trunc('month', CAST(timezone('UTC', updated_at) AS DATE)) AS DATE) AS change_month,
         CAST(timezone('UTC', updated_at) AS DATE) - order_date AS delay_days
  FROM versions
)
SELECT store_id, change_month, count(*) AS versions, avg(delay_days) AS mean_delay_days,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM late WHERE delay_days >= 30 GROUP BY 1, 2
