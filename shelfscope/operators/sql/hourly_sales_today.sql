-- Revenue and lines per UTC hour of the reporting day.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date = DATE '2026-06-30')
SELECT CAST(hour(sale_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       COUNT(*) AS lines
FROM s GROUP BY 1
