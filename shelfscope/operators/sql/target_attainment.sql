-- Mean store sales-to-target ratio over 90 days as a percentage with one decimal.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
d AS (SELECT store_id, sale_date, SUM(total_amount) AS revenue FROM s GROUP BY store_id, sale_date),
p AS (SELECT store_id, AVG(CAST(revenue AS DOUBLE)) AS avg_daily_sales FROM d GROUP BY store_id)
SELECT ROUND(AVG(p.avg_daily_sales / CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END) * 100, 1)
       AS attainment_pct
FROM stores st LEFT JOIN p USING (store_id)
