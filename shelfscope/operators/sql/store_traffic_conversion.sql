-- Per store and day over 30 days: transactions, customers, revenue, footfall estimate and conversion.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30')
SELECT store_id, sale_date, COUNT(DISTINCT transaction_id) AS transactions, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, AVG(CAST(total_amount AS DOUBLE)) AS avg_line_amount,
       COUNT(DISTINCT customer_id) * 1.5 AS estimated_footfall,
       CASE WHEN COUNT(DISTINCT customer_id) > 0 THEN COUNT(DISTINCT transaction_id) / (COUNT(DISTINCT customer_id) * 1.5) END AS conversion_rate
FROM s GROUP BY store_id, sale_date
