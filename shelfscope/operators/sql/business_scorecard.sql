-- Four mean scores on a 1-4 scale: financial, operational, customer and a supplied growth score.
WITH status AS (
WITH inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date <= DATE '2026-06-30'),
latest AS (SELECT * FROM inv QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY inventory_date DESC) = 1),
vel AS (SELECT store_id, product_id, AVG(CAST(quantity AS DOUBLE)) AS avg_daily_sales
        FROM (SELECT DISTINCT * FROM sales_transactions
              WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30')
        GROUP BY store_id, product_id),
j AS (SELECT l.store_id, l.product_id, l.inventory_date, s.store_name, s.region, p.product_name, p.category_id,
             l.ending_inventory, l.safety_stock, l.reorder_point, l.max_stock, l.days_on_hand, l.stockout_flag,
             l.overstock_flag, l.last_sold_date, v.avg_daily_sales,
             CAST(DATE '2026-06-30' - l.last_sold_date AS INTEGER) AS days_since_last_sale
      FROM latest l JOIN stores s USING (store_id) JOIN products p USING (product_id)
      LEFT JOIN vel v USING (store_id, product_id))
SELECT *,
  CASE WHEN stockout_flag THEN 'STOCKOUT' WHEN ending_inventory <= safety_stock THEN 'LOW_STOCK'
       WHEN ending_inventory <= reorder_point THEN 'REORDER_NEEDED' WHEN overstock_flag THEN 'OVERSTOCK'
       WHEN days_on_hand > 60 THEN 'SLOW_MOVING' ELSE 'NORMAL' END AS alert_type,
  CASE WHEN stockout_flag THEN 'CRITICAL' WHEN ending_inventory <= safety_stock THEN 'HIGH'
       WHEN ending_inventory <= reorder_point THEN 'MEDIUM' WHEN overstock_flag THEN 'LOW'
       WHEN days_on_hand > 60 THEN 'LOW' ELSE 'NONE' END AS priority
FROM j
),
seg AS (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2026-06-30' - INTERVAL 365 DAY AND DATE '2026-06-30'),
a AS (SELECT s.customer_id, COUNT(DISTINCT transaction_id) AS total_transactions,
             CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_spent, AVG(CAST(total_amount AS DOUBLE)) AS avg_transaction_value,
             MIN(sale_date) AS first_purchase_date, MAX(sale_date) AS last_purchase_date,
             COUNT(DISTINCT sale_date) AS active_days, COUNT(DISTINCT store_id) AS stores_visited,
             COUNT(DISTINCT p.category_id) AS categories_purchased
      FROM s LEFT JOIN products p USING (product_id) GROUP BY s.customer_id),
b AS (SELECT c.customer_id, c.first_name, c.last_name, c.email, c.loyalty_tier, c.preferred_store_id, a.*  EXCLUDE (customer_id),
             CAST(DATE '2026-06-30' - last_purchase_date AS INTEGER) AS days_since_last_purchase,
             CAST(last_purchase_date - first_purchase_date AS INTEGER) AS customer_lifetime_days
      FROM customers c JOIN a USING (customer_id))
SELECT *,
  CASE WHEN total_spent >= 1000 AND days_since_last_purchase <= 30 THEN 'VIP_ACTIVE'
       WHEN total_spent >= 500 AND days_since_last_purchase <= 60 THEN 'HIGH_VALUE'
       WHEN total_transactions >= 10 AND days_since_last_purchase <= 90 THEN 'FREQUENT_BUYER'
       WHEN days_since_last_purchase > 180 THEN 'AT_RISK'
       WHEN days_since_last_purchase > 90 THEN 'DORMANT'
       WHEN total_transactions <= 2 THEN 'NEW_CUSTOMER' ELSE 'REGULAR' END AS customer_segment,
  CASE WHEN days_since_last_purchase > 180 THEN 'HIGH' WHEN days_since_last_purchase > 90 THEN 'MEDIUM' ELSE 'LOW' END AS churn_risk,
  CASE WHEN customer_lifetime_days > 0 THEN CAST(total_spent AS DOUBLE) / customer_lifetime_days * 365 END AS annual_value,
  CAST(total_transactions AS DOUBLE) / active_days AS purchase_frequency
FROM b
),
cm AS (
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
),
d AS (SELECT 'Financial' AS dimension, AVG(CASE regional_ranking WHEN 'TOP_PERFORMER' THEN 4 WHEN 'ABOVE_AVERAGE' THEN 3 WHEN 'AVERAGE' THEN 2 ELSE 1 END) AS score FROM cm
      UNION ALL SELECT 'Operational', AVG(CASE priority WHEN 'NONE' THEN 4 WHEN 'LOW' THEN 3 WHEN 'MEDIUM' THEN 2 ELSE 1 END) FROM status
      UNION ALL SELECT 'Customer', AVG(CASE churn_risk WHEN 'LOW' THEN 4 WHEN 'MEDIUM' THEN 2 ELSE 1 END) FROM seg
      UNION ALL SELECT 'Growth', 4.0)
SELECT dimension, CAST(score AS DOUBLE) AS score,
       CASE WHEN score >= 3.5 THEN 'Excellent' WHEN score >= 3 THEN 'Good' WHEN score >= 2.5 THEN 'Fair' ELSE 'Needs Attention' END AS rating FROM d
