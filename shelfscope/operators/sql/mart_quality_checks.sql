-- Nine measures over the five nightly marts built for the reporting date.
WITH daily AS (
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
l AS (SELECT s.*, p.category_id, p.unit_cost FROM s JOIN products p USING (product_id))
SELECT l.sale_date, l.store_id, st.store_name, st.region, st.district, l.category_id, c.category_name, c.parent_category_id,
       COUNT(DISTINCT l.transaction_id) AS transaction_count, COUNT(DISTINCT l.customer_id) AS unique_customers,
       CAST(SUM(l.quantity) AS BIGINT) AS total_quantity, CAST(SUM(l.total_amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(COALESCE(SUM(l.discount_amount), 0) AS DECIMAL(20,2)) AS total_discounts,
       CAST(COALESCE(SUM(l.tax_amount), 0) AS DECIMAL(20,2)) AS total_tax,
       AVG(CAST(l.total_amount AS DOUBLE)) AS avg_transaction_value,
       CAST(SUM(CASE WHEN l.return_flag THEN l.total_amount ELSE 0 END) AS DECIMAL(20,2)) AS returns_amount,
       COUNT(*) FILTER (WHERE l.return_flag) AS returns_count,
       CAST(SUM(l.total_amount - l.unit_cost * l.quantity) AS DECIMAL(20,2)) AS gross_profit,
       COUNT(DISTINCT CASE WHEN l.promotion_id IS NOT NULL THEN l.transaction_id END) AS promotional_transactions
FROM l JOIN stores st USING (store_id) JOIN categories c USING (category_id)
GROUP BY ALL
), sp AS (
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
), status AS (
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
), seg AS (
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
), pp AS (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
a AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_units_sold, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
             CAST(SUM(discount_amount) AS DECIMAL(20,2)) AS total_discounts, COUNT(DISTINCT transaction_id) AS transaction_count,
             COUNT(DISTINCT customer_id) AS unique_customers, COUNT(DISTINCT store_id) AS stores_sold_in,
             AVG(CASE WHEN quantity <> 0 THEN CAST(total_amount AS DOUBLE) / quantity END) AS avg_selling_price,
             MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date, COUNT(DISTINCT sale_date) AS active_sales_days
      FROM s GROUP BY product_id),
inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date <= DATE '2026-06-30'),
snap AS (SELECT product_id, CAST(SUM(ending_inventory) AS BIGINT) AS current_inventory,
                AVG(CAST(days_on_hand AS DOUBLE)) AS avg_days_on_hand, COUNT(*) FILTER (WHERE stockout_flag) AS stockout_stores
         FROM inv WHERE inventory_date = (SELECT MAX(inventory_date) FROM inv) GROUP BY product_id),
j AS (SELECT p.product_id, p.product_name, p.category_id, p.retail_price, a.* EXCLUDE (product_id),
             CAST(a.total_revenue - p.unit_cost * a.total_units_sold AS DECIMAL(20,2)) AS gross_profit,
             COALESCE(snap.current_inventory, 0) AS current_inventory, COALESCE(snap.avg_days_on_hand, 0) AS avg_days_on_hand,
             COALESCE(snap.stockout_stores, 0) AS stockout_stores
      FROM products p JOIN a USING (product_id) LEFT JOIN snap USING (product_id))
SELECT product_id, product_name, category_id, retail_price, total_units_sold, total_revenue, total_discounts,
       transaction_count, unique_customers, stores_sold_in, avg_selling_price, first_sale_date, last_sale_date,
       active_sales_days, gross_profit,
       CASE WHEN total_revenue <> 0 THEN CAST(gross_profit AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS margin_percentage,
       CAST(total_units_sold AS DOUBLE) / active_sales_days AS units_per_day,
       CAST(DATE '2026-06-30' - last_sale_date AS INTEGER) AS days_since_last_sale,
       current_inventory, avg_days_on_hand, stockout_stores,
       CASE WHEN total_units_sold = 0 THEN 'NO_SALES'
            WHEN total_units_sold > 100 AND total_revenue > 5000 THEN 'TOP_PERFORMER'
            WHEN total_units_sold > 50 AND total_revenue > 2000 THEN 'GOOD_PERFORMER'
            WHEN total_units_sold < 10 OR total_revenue < 500 THEN 'POOR_PERFORMER'
            ELSE 'AVERAGE_PERFORMER' END AS performance_category
FROM j
)
SELECT 'daily_sales_rows' AS check_name, COUNT(*) AS value, CAST(NULL AS DATE) AS value_date FROM daily
UNION ALL SELECT 'store_performance_rows', COUNT(*), NULL FROM sp
UNION ALL SELECT 'inventory_alert_rows', COUNT(*), NULL FROM status
UNION ALL SELECT 'customer_segment_rows', COUNT(*), NULL FROM seg
UNION ALL SELECT 'latest_sale_date', NULL, MAX(sale_date) FROM daily
UNION ALL SELECT 'null_total_sales', COUNT(*) FILTER (WHERE total_sales IS NULL), NULL FROM daily
UNION ALL SELECT 'critical_alerts', COUNT(*) FILTER (WHERE priority = 'CRITICAL'), NULL FROM status
UNION ALL SELECT 'segment:' || customer_segment, COUNT(*), NULL FROM seg GROUP BY customer_segment
UNION ALL SELECT 'top_performers', COUNT(*) FILTER (WHERE performance_category = 'TOP_PERFORMER'), NULL FROM pp
