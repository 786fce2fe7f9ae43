-- Four exception rows: critical stockouts, underperforming stores, valuable churn risks and weak suppliers.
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
sp AS (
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
),
alerts AS (SELECT * FROM status WHERE COALESCE(stockout_flag, false) OR COALESCE(overstock_flag, false)
           OR COALESCE(ending_inventory <= reorder_point, false) OR COALESCE(days_on_hand > 60, false)),
r AS (SELECT 'Critical Stockouts' AS issue_type, COUNT(*) AS affected,
             COALESCE(SUM(a.days_since_last_sale * a.avg_daily_sales * CAST(p.retail_price AS DOUBLE)), 0) AS impact_value,
             'Lost Revenue' AS impact_type, 'HIGH' AS severity, 'Emergency replenishment and supplier escalation' AS action
      FROM alerts a LEFT JOIN products p USING (product_id) WHERE a.alert_type = 'STOCKOUT' AND a.priority = 'CRITICAL'
      UNION ALL SELECT 'Underperforming Stores', COUNT(*), COALESCE(SUM((daily_sales_target - avg_daily_sales) * 30), 0), 'Revenue Gap', 'MEDIUM',
             'Store manager coaching and performance review' FROM sp WHERE sales_vs_target_ratio < 0.8
      UNION ALL SELECT 'Customer Churn Risk', COUNT(*), COALESCE(SUM(CAST(total_spent AS DOUBLE) * 0.3), 0), 'Customer Lifetime Value', 'MEDIUM',
             'Targeted retention campaigns and outreach' FROM seg WHERE churn_risk = 'HIGH' AND total_spent >= 500
      UNION ALL SELECT 'Supplier Issues', COUNT(*), 0.0, 'Service Disruption', 'LOW', 'Supplier performance review and alternatives evaluation'
             FROM suppliers WHERE is_active AND performance_rating < 3)
SELECT issue_type, affected, impact_value, impact_type, severity,
       CASE severity WHEN 'HIGH' THEN 'Immediate Action Required' WHEN 'MEDIUM' THEN 'Address This Week' ELSE 'Monitor and Plan' END AS urgency, action
FROM r
