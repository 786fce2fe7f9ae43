-- Per store and UTC hour over the last week: lines, revenue, mean line amount.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 7 DAY AND DATE '2026-06-30')
SELECT store_id, CAST(hour(sale_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, COUNT(*) AS line_count,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_line_amount
FROM s GROUP BY 1, 2
