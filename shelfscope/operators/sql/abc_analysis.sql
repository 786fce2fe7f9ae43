-- Products classed A, B or C by cumulative share of 90-day revenue.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
r AS (SELECT product_id, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue FROM s GROUP BY product_id),
c AS (SELECT product_id, revenue, ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank,
             CAST(SUM(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
               / CAST(SUM(revenue) OVER () AS DOUBLE) AS cumulative_share FROM r)
SELECT product_id, revenue, revenue_rank, cumulative_share,
       CASE WHEN revenue_rank = 1 OR cumulative_share <= 0.80 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
