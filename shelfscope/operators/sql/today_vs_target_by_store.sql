-- Per store: the reporting day's revenue against its daily target.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date = DATE '2026-06-30'),
r AS (SELECT store_id, SUM(total_amount) AS rev FROM s GROUP BY store_id)
SELECT st.store_id, st.store_name, CAST(COALESCE(r.rev, 0) AS DECIMAL(20,2)) AS today_revenue,
       CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END AS daily_sales_target,
       CAST(COALESCE(r.rev, 0) AS DOUBLE) * 100.0 /
       CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END AS attainment_pct
FROM stores st LEFT JOIN r USING (store_id)
