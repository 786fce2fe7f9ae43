-- One row over the last 30 days: revenue, transactions, customers, mean line amount to cents.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30')
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue, COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT customer_id) AS customers, CAST(ROUND(AVG(total_amount), 2) AS DECIMAL(20,2)) AS avg_line_amount
FROM s
