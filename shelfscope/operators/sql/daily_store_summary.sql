-- Revenue, distinct customers and transactions per day and store (exact repeats once, up to the reporting date).
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date IS NOT NULL AND sale_date <= DATE '2026-06-30')
SELECT sale_date, store_id, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT transaction_id) AS transactions, COUNT(*) AS lines
FROM s GROUP BY sale_date, store_id
