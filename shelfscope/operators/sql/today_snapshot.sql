-- One headline row for the reporting day, chain-wide.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date = DATE '2026-06-30')
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue, COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT customer_id) AS customers, AVG(CAST(total_amount AS DOUBLE)) AS avg_line_amount,
       COUNT(*) FILTER (WHERE return_flag) AS returned_lines
FROM s
