-- Revenue and transactions per day over the last 30 days.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30')
SELECT sale_date, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, COUNT(DISTINCT transaction_id) AS transactions
FROM s GROUP BY sale_date
