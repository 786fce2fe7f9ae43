-- Chain revenue per calendar month over the last 12 months (first month partial).
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2025-06-30' AND DATE '2026-06-30')
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       COUNT(DISTINCT transaction_id) AS transactions
FROM s GROUP BY 1
