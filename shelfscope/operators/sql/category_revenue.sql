-- Revenue and transactions per category name over the last 30 days.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30')
SELECT c.category_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS revenue, COUNT(DISTINCT s.transaction_id) AS transactions
FROM s JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_name
