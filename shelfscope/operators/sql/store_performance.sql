-- Per store: means over days with sales in the last 90 days against floor-area targets.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
d AS (SELECT store_id, sale_date, SUM(total_amount) AS revenue, COUNT(DISTINCT transaction_id) AS transactions,
             COUNT(DISTINCT customer_id) AS customers FROM s GROUP BY store_id, sale_date),
p AS (SELECT store_id, COUNT(*) AS days_with_sales, AVG(CAST(revenue AS DOUBLE)) AS avg_daily_sales,
             AVG(CAST(transactions AS DOUBLE)) AS avg_daily_transactions, AVG(CAST(customers AS DOUBLE)) AS avg_daily_customers,
             AVG(CASE WHEN customers > 0 THEN CAST(revenue AS DOUBLE) / customers END) AS avg_sales_per_customer
      FROM d GROUP BY store_id),
t AS (SELECT st.store_id, st.store_name, st.region, st.district, st.square_footage,
             CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END AS daily_sales_target,
             CASE WHEN st.square_footage > 12000 THEN 100 WHEN st.square_footage > 8000 THEN 75 ELSE 50 END AS daily_transaction_target
      FROM stores st)
SELECT t.store_id, t.store_name, t.region, t.district, t.square_footage, p.days_with_sales, p.avg_daily_sales,
       p.avg_daily_transactions, p.avg_daily_customers, p.avg_sales_per_customer, t.daily_sales_target,
       t.daily_transaction_target, p.avg_daily_sales / t.daily_sales_target AS sales_vs_target_ratio,
       p.avg_daily_transactions / t.daily_transaction_target AS transactions_vs_target_ratio,
       p.avg_daily_sales / NULLIF(t.square_footage, 0) AS sales_per_sqft
FROM t LEFT JOIN p USING (store_id)
