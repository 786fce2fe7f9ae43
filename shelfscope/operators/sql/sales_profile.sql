-- Profile of the loaded sales table, every row counted.
SELECT COUNT(*) AS lines, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_line_amount, COUNT(DISTINCT customer_id) AS customers,
       COUNT(DISTINCT store_id) AS stores, COUNT(DISTINCT product_id) AS products,
       COUNT(DISTINCT transaction_id) AS transactions, MIN(sale_date) AS first_date, MAX(sale_date) AS last_date
FROM sales_transactions
