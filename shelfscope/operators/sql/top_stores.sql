-- The ten stores with the highest mean daily sales over 90 days.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
d AS (SELECT store_id, sale_date, SUM(total_amount) AS revenue FROM s GROUP BY store_id, sale_date),
p AS (SELECT store_id, AVG(CAST(revenue AS DOUBLE)) AS avg_daily_sales FROM d GROUP BY store_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.avg_daily_sales DESC, st.store_id) AS INTEGER) AS rank, st.store_id, st.store_name, st.region,
       p.avg_daily_sales,
       p.avg_daily_sales / CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END AS sales_vs_target_ratio,
       p.avg_daily_sales / NULLIF(st.square_footage, 0) AS sales_per_sqft
FROM stores st JOIN p USING (store_id)
QUALIFY rank <= 10
