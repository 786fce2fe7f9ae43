-- Per store, Monday-based weekly revenue, transactions and customers with week-over-week growth.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 84 DAY AND DATE '2026-06-30'),
w AS (SELECT store_id, CAST(date_trunc('week', sale_date) AS DATE) AS week_start, SUM(total_amount) AS revenue,
             COUNT(DISTINCT transaction_id) AS transactions, COUNT(DISTINCT customer_id) AS customers FROM s GROUP BY 1, 2)
SELECT w.store_id, w.week_start, CAST(w.revenue AS DECIMAL(20,2)) AS revenue, w.transactions, w.customers,
       CAST(COALESCE(p.revenue, 0) AS DECIMAL(20,2)) AS prev_week_revenue,
       CASE WHEN COALESCE(p.revenue, 0) > 0 THEN CAST(w.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) * 100 ELSE 0 END
         AS revenue_growth_pct,
       CASE WHEN COALESCE(p.transactions, 0) > 0 THEN CAST(w.transactions - p.transactions AS DOUBLE) / p.transactions * 100 ELSE 0 END
         AS transaction_growth_pct
FROM w LEFT JOIN w p ON p.store_id = w.store_id AND p.week_start = w.week_start - INTERVAL 7 DAY
WHERE w.week_start >= DATE '2026-06-30' - INTERVAL 56 DAY
