-- Each store's 90-day daily sales against its region and the chain: means, medians, ratios, ranks and standing.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
d AS (SELECT store_id, sale_date, SUM(total_amount) AS revenue, COUNT(DISTINCT transaction_id) AS transactions
      FROM s GROUP BY store_id, sale_date),
p AS (SELECT store_id, AVG(CAST(revenue AS DOUBLE)) AS avg_daily_sales, AVG(CAST(transactions AS DOUBLE)) AS avg_daily_transactions
      FROM d GROUP BY store_id),
b AS (SELECT st.store_id, st.store_name, st.region, p.avg_daily_sales, p.avg_daily_transactions,
             p.avg_daily_sales / NULLIF(st.square_footage, 0) AS sales_per_sqft,
             p.avg_daily_sales / CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END
               AS sales_vs_target_ratio
      FROM stores st LEFT JOIN p USING (store_id)),
r AS (SELECT region, AVG(avg_daily_sales) AS region_avg_sales, AVG(avg_daily_transactions) AS region_avg_transactions,
             AVG(sales_per_sqft) AS region_avg_sales_per_sqft, quantile_cont(avg_daily_sales, 0.5) AS region_median_sales
      FROM b GROUP BY region),
c AS (SELECT AVG(avg_daily_sales) AS company_avg_sales, quantile_cont(avg_daily_sales, 0.5) AS company_median_sales FROM b)
SELECT b.*, r.region_avg_sales, r.region_avg_transactions, r.region_avg_sales_per_sqft, r.region_median_sales,
       c.company_avg_sales, c.company_median_sales,
       b.avg_daily_sales / r.region_avg_sales AS vs_region_performance,
       b.avg_daily_sales / c.company_avg_sales AS vs_company_performance,
       CAST(RANK() OVER (PARTITION BY b.region ORDER BY b.avg_daily_sales DESC NULLS LAST) AS INTEGER) AS region_sales_rank,
       CAST(RANK() OVER (ORDER BY b.avg_daily_sales DESC NULLS LAST) AS INTEGER) AS company_sales_rank,
       CASE WHEN b.avg_daily_sales / r.region_avg_sales > 1.2 THEN 'TOP_PERFORMER'
            WHEN b.avg_daily_sales / r.region_avg_sales > 1.1 THEN 'ABOVE_AVERAGE'
            WHEN b.avg_daily_sales / r.region_avg_sales > 0.9 THEN 'AVERAGE'
            WHEN b.avg_daily_sales / r.region_avg_sales > 0.8 THEN 'BELOW_AVERAGE' ELSE 'UNDERPERFORMER' END AS regional_ranking
FROM b JOIN r USING (region) CROSS JOIN c
