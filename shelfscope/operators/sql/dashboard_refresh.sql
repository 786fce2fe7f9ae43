-- Rows of every dashboard dataset for the reporting date.
SELECT 'today_snapshot' AS dataset, 'store' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date = DATE '2026-06-30')
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue, COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT customer_id) AS customers, AVG(CAST(total_amount AS DOUBLE)) AS avg_line_amount,
       COUNT(*) FILTER (WHERE return_flag) AS returned_lines
FROM s
)) AS row_count
UNION ALL SELECT 'target_attainment' AS dataset, 'store' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
d AS (SELECT store_id, sale_date, SUM(total_amount) AS revenue FROM s GROUP BY store_id, sale_date),
p AS (SELECT store_id, AVG(CAST(revenue AS DOUBLE)) AS avg_daily_sales FROM d GROUP BY store_id)
SELECT ROUND(AVG(p.avg_daily_sales / CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END) * 100, 1)
       AS attainment_pct
FROM stores st LEFT JOIN p USING (store_id)
)) AS row_count
UNION ALL SELECT 'today_vs_target_by_store' AS dataset, 'store' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date = DATE '2026-06-30'),
r AS (SELECT store_id, SUM(total_amount) AS rev FROM s GROUP BY store_id)
SELECT st.store_id, st.store_name, CAST(COALESCE(r.rev, 0) AS DECIMAL(20,2)) AS today_revenue,
       CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END AS daily_sales_target,
       CAST(COALESCE(r.rev, 0) AS DOUBLE) * 100.0 /
       CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END AS attainment_pct
FROM stores st LEFT JOIN r USING (store_id)
)) AS row_count
UNION ALL SELECT 'daily_revenue_trend' AS dataset, 'store' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30')
SELECT sale_date, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, COUNT(DISTINCT transaction_id) AS transactions
FROM s GROUP BY sale_date
)) AS row_count
UNION ALL SELECT 'hourly_sales_today' AS dataset, 'store' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date = DATE '2026-06-30')
SELECT CAST(hour(sale_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       COUNT(*) AS lines
FROM s GROUP BY 1
)) AS row_count
UNION ALL SELECT 'top_products' AS dataset, 'merchandising' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30'),
n AS (SELECT p.product_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS revenue, CAST(SUM(s.quantity) AS BIGINT) AS units
      FROM s JOIN products p USING (product_id) GROUP BY p.product_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, product_name) AS INTEGER) AS rank, product_name, revenue, units
FROM n QUALIFY rank <= 20
)) AS row_count
UNION ALL SELECT 'alert_counters' AS dataset, 'supply' AS dashboard, (SELECT COUNT(*) FROM (
WITH inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date <= DATE '2026-06-30'),
latest AS (SELECT * FROM inv QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY inventory_date DESC) = 1),
j AS (SELECT CASE WHEN stockout_flag THEN 'STOCKOUT' WHEN ending_inventory <= safety_stock THEN 'LOW_STOCK'
                  WHEN ending_inventory <= reorder_point THEN 'REORDER_NEEDED' WHEN overstock_flag THEN 'OVERSTOCK'
                  WHEN days_on_hand > 60 THEN 'SLOW_MOVING' ELSE 'NORMAL' END AS alert_type
      FROM latest l JOIN stores s USING (store_id) JOIN products p USING (product_id))
SELECT COUNT(*) FILTER (WHERE alert_type = 'STOCKOUT') AS critical, COUNT(*) FILTER (WHERE alert_type = 'STOCKOUT') AS stockout,
       COUNT(*) FILTER (WHERE alert_type = 'LOW_STOCK') AS low_stock, COUNT(*) FILTER (WHERE alert_type = 'OVERSTOCK') AS overstock,
       COUNT(*) FILTER (WHERE alert_type = 'SLOW_MOVING') AS slow_moving
FROM j
)) AS row_count
UNION ALL SELECT 'alert_distribution' AS dataset, 'supply' AS dashboard, (SELECT COUNT(*) FROM (
WITH inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date <= DATE '2026-06-30'),
latest AS (SELECT * FROM inv QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY inventory_date DESC) = 1),
j AS (SELECT l.* FROM latest l JOIN stores s USING (store_id) JOIN products p USING (product_id))
SELECT CASE WHEN stockout_flag THEN 'STOCKOUT' WHEN ending_inventory <= safety_stock THEN 'LOW_STOCK'
            WHEN ending_inventory <= reorder_point THEN 'REORDER_NEEDED' WHEN overstock_flag THEN 'OVERSTOCK'
            WHEN days_on_hand > 60 THEN 'SLOW_MOVING' ELSE 'NORMAL' END AS alert_type,
       COUNT(*) AS positions
FROM j GROUP BY 1
)) AS row_count
UNION ALL SELECT 'urgent_alerts' AS dataset, 'supply' AS dashboard, (SELECT COUNT(*) FROM (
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
      LEFT JOIN vel v USING (store_id, product_id)),
status AS (SELECT *,
  CASE WHEN stockout_flag THEN 'STOCKOUT' WHEN ending_inventory <= safety_stock THEN 'LOW_STOCK'
       WHEN ending_inventory <= reorder_point THEN 'REORDER_NEEDED' WHEN overstock_flag THEN 'OVERSTOCK'
       WHEN days_on_hand > 60 THEN 'SLOW_MOVING' ELSE 'NORMAL' END AS alert_type,
  CASE WHEN stockout_flag THEN 'CRITICAL' WHEN ending_inventory <= safety_stock THEN 'HIGH'
       WHEN ending_inventory <= reorder_point THEN 'MEDIUM' WHEN overstock_flag THEN 'LOW'
       WHEN days_on_hand > 60 THEN 'LOW' ELSE 'NONE' END AS priority
  FROM j),
alerts AS (SELECT * FROM status WHERE COALESCE(stockout_flag, false) OR COALESCE(overstock_flag, false)
           OR COALESCE(ending_inventory <= reorder_point, false) OR COALESCE(days_on_hand > 60, false))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CASE WHEN priority = 'CRITICAL' THEN 1 ELSE 2 END, ending_inventory NULLS LAST, store_id, product_id) AS INTEGER) AS rank,
       store_id, store_name, product_id, product_name, alert_type, priority, ending_inventory, safety_stock, reorder_point
FROM status WHERE priority IN ('CRITICAL', 'HIGH') QUALIFY rank <= 20
)) AS row_count
UNION ALL SELECT 'quick_reorder_list' AS dataset, 'supply' AS dashboard, (SELECT COUNT(*) FROM (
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
      LEFT JOIN vel v USING (store_id, product_id)),
status AS (SELECT *,
  CASE WHEN stockout_flag THEN 'STOCKOUT' WHEN ending_inventory <= safety_stock THEN 'LOW_STOCK'
       WHEN ending_inventory <= reorder_point THEN 'REORDER_NEEDED' WHEN overstock_flag THEN 'OVERSTOCK'
       WHEN days_on_hand > 60 THEN 'SLOW_MOVING' ELSE 'NORMAL' END AS alert_type,
  CASE WHEN stockout_flag THEN 'CRITICAL' WHEN ending_inventory <= safety_stock THEN 'HIGH'
       WHEN ending_inventory <= reorder_point THEN 'MEDIUM' WHEN overstock_flag THEN 'LOW'
       WHEN days_on_hand > 60 THEN 'LOW' ELSE 'NONE' END AS priority
  FROM j),
alerts AS (SELECT * FROM status WHERE COALESCE(stockout_flag, false) OR COALESCE(overstock_flag, false)
           OR COALESCE(ending_inventory <= reorder_point, false) OR COALESCE(days_on_hand > 60, false))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CASE WHEN priority = 'CRITICAL' THEN 1 ELSE 2 END, ending_inventory NULLS LAST, store_id, product_id) AS INTEGER) AS rank,
       store_id, product_id, product_name, priority, ending_inventory, reorder_point, avg_daily_sales,
       CAST(CASE WHEN reorder_point IS NULL THEN CEIL(avg_daily_sales * 7)
            ELSE GREATEST(reorder_point - ending_inventory, CEIL(avg_daily_sales * 7)) END AS BIGINT) AS reorder_qty
FROM status WHERE priority IN ('CRITICAL', 'HIGH') AND avg_daily_sales > 0 QUALIFY rank <= 30
)) AS row_count
UNION ALL SELECT 'slow_moving_stock' AS dataset, 'supply' AS dashboard, (SELECT COUNT(*) FROM (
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
      LEFT JOIN vel v USING (store_id, product_id)),
status AS (SELECT *,
  CASE WHEN stockout_flag THEN 'STOCKOUT' WHEN ending_inventory <= safety_stock THEN 'LOW_STOCK'
       WHEN ending_inventory <= reorder_point THEN 'REORDER_NEEDED' WHEN overstock_flag THEN 'OVERSTOCK'
       WHEN days_on_hand > 60 THEN 'SLOW_MOVING' ELSE 'NORMAL' END AS alert_type,
  CASE WHEN stockout_flag THEN 'CRITICAL' WHEN ending_inventory <= safety_stock THEN 'HIGH'
       WHEN ending_inventory <= reorder_point THEN 'MEDIUM' WHEN overstock_flag THEN 'LOW'
       WHEN days_on_hand > 60 THEN 'LOW' ELSE 'NONE' END AS priority
  FROM j),
alerts AS (SELECT * FROM status WHERE COALESCE(stockout_flag, false) OR COALESCE(overstock_flag, false)
           OR COALESCE(ending_inventory <= reorder_point, false) OR COALESCE(days_on_hand > 60, false))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY days_on_hand DESC NULLS LAST, store_id, product_id) AS INTEGER) AS rank,
       store_id, store_name, product_id, product_name, ending_inventory, days_on_hand, days_since_last_sale
FROM status WHERE alert_type = 'SLOW_MOVING' QUALIFY rank <= 15
)) AS row_count
UNION ALL SELECT 'category_days_on_hand' AS dataset, 'supply' AS dashboard, (SELECT COUNT(*) FROM (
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
      LEFT JOIN vel v USING (store_id, product_id)),
status AS (SELECT *,
  CASE WHEN stockout_flag THEN 'STOCKOUT' WHEN ending_inventory <= safety_stock THEN 'LOW_STOCK'
       WHEN ending_inventory <= reorder_point THEN 'REORDER_NEEDED' WHEN overstock_flag THEN 'OVERSTOCK'
       WHEN days_on_hand > 60 THEN 'SLOW_MOVING' ELSE 'NORMAL' END AS alert_type,
  CASE WHEN stockout_flag THEN 'CRITICAL' WHEN ending_inventory <= safety_stock THEN 'HIGH'
       WHEN ending_inventory <= reorder_point THEN 'MEDIUM' WHEN overstock_flag THEN 'LOW'
       WHEN days_on_hand > 60 THEN 'LOW' ELSE 'NONE' END AS priority
  FROM j),
alerts AS (SELECT * FROM status WHERE COALESCE(stockout_flag, false) OR COALESCE(overstock_flag, false)
           OR COALESCE(ending_inventory <= reorder_point, false) OR COALESCE(days_on_hand > 60, false))
SELECT s.category_id, c.category_name, AVG(CAST(s.days_on_hand AS DOUBLE)) AS avg_days_on_hand, COUNT(DISTINCT s.product_id) AS products
FROM status s JOIN categories c USING (category_id) GROUP BY ALL
)) AS row_count
UNION ALL SELECT 'category_revenue' AS dataset, 'merchandising' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30')
SELECT c.category_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS revenue, COUNT(DISTINCT s.transaction_id) AS transactions
FROM s JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_name
)) AS row_count
UNION ALL SELECT 'product_matrix' AS dataset, 'merchandising' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
a AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_units_sold, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
             COUNT(DISTINCT sale_date) AS active_sales_days, MAX(sale_date) AS last_sale_date, COUNT(DISTINCT transaction_id) AS transaction_count
      FROM s GROUP BY product_id),
inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date <= DATE '2026-06-30'),
snap AS (SELECT product_id, CAST(SUM(ending_inventory) AS BIGINT) AS current_inventory,
                AVG(CAST(days_on_hand AS DOUBLE)) AS avg_days_on_hand, COUNT(*) FILTER (WHERE stockout_flag) AS stockout_stores
         FROM inv WHERE inventory_date = (SELECT MAX(inventory_date) FROM inv) GROUP BY product_id),
pp0 AS (SELECT p.product_id, p.product_name, p.category_id, p.retail_price, p.unit_cost, p.supplier_id, p.is_active, p.launch_date,
               a.total_units_sold AS total_units_sold, a.total_revenue AS total_revenue,
               a.transaction_count AS transaction_count,
               CAST(a.total_revenue - p.unit_cost * a.total_units_sold AS DECIMAL(20,2)) AS gross_profit,
               CAST(a.total_units_sold AS DOUBLE) / NULLIF(a.active_sales_days, 0) AS units_per_day,
               CAST(DATE '2026-06-30' - a.last_sale_date AS INTEGER) AS days_since_last_sale,
               COALESCE(snap.current_inventory, 0) AS current_inventory, COALESCE(snap.avg_days_on_hand, 0) AS avg_days_on_hand,
               COALESCE(snap.stockout_stores, 0) AS stockout_stores
        FROM products p JOIN a USING (product_id) LEFT JOIN snap USING (product_id)),
pp AS (SELECT *, CAST(gross_profit AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) AS margin_percentage,
              CASE WHEN total_units_sold = 0 THEN 'NO_SALES'
                   WHEN total_units_sold > 100 AND total_revenue > 5000 THEN 'TOP_PERFORMER'
                   WHEN total_units_sold > 50 AND total_revenue > 2000 THEN 'GOOD_PERFORMER'
                   WHEN total_units_sold < 10 OR total_revenue < 500 THEN 'POOR_PERFORMER'
                   ELSE 'AVERAGE_PERFORMER' END AS performance_category
       FROM pp0)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank, product_id, product_name, total_revenue,
       total_units_sold, margin_percentage, performance_category
FROM pp WHERE total_revenue > 0 QUALIFY rank <= 50
)) AS row_count
UNION ALL SELECT 'slow_moving_products' AS dataset, 'merchandising' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
a AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_units_sold, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
             COUNT(DISTINCT sale_date) AS active_sales_days, MAX(sale_date) AS last_sale_date, COUNT(DISTINCT transaction_id) AS transaction_count
      FROM s GROUP BY product_id),
inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date <= DATE '2026-06-30'),
snap AS (SELECT product_id, CAST(SUM(ending_inventory) AS BIGINT) AS current_inventory,
                AVG(CAST(days_on_hand AS DOUBLE)) AS avg_days_on_hand, COUNT(*) FILTER (WHERE stockout_flag) AS stockout_stores
         FROM inv WHERE inventory_date = (SELECT MAX(inventory_date) FROM inv) GROUP BY product_id),
pp0 AS (SELECT p.product_id, p.product_name, p.category_id, p.retail_price, p.unit_cost, p.supplier_id, p.is_active, p.launch_date,
               a.total_units_sold AS total_units_sold, a.total_revenue AS total_revenue,
               a.transaction_count AS transaction_count,
               CAST(a.total_revenue - p.unit_cost * a.total_units_sold AS DECIMAL(20,2)) AS gross_profit,
               CAST(a.total_units_sold AS DOUBLE) / NULLIF(a.active_sales_days, 0) AS units_per_day,
               CAST(DATE '2026-06-30' - a.last_sale_date AS INTEGER) AS days_since_last_sale,
               COALESCE(snap.current_inventory, 0) AS current_inventory, COALESCE(snap.avg_days_on_hand, 0) AS avg_days_on_hand,
               COALESCE(snap.stockout_stores, 0) AS stockout_stores
        FROM products p JOIN a USING (product_id) LEFT JOIN snap USING (product_id)),
pp AS (SELECT *, CAST(gross_profit AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) AS margin_percentage,
              CASE WHEN total_units_sold = 0 THEN 'NO_SALES'
                   WHEN total_units_sold > 100 AND total_revenue > 5000 THEN 'TOP_PERFORMER'
                   WHEN total_units_sold > 50 AND total_revenue > 2000 THEN 'GOOD_PERFORMER'
                   WHEN total_units_sold < 10 OR total_revenue < 500 THEN 'POOR_PERFORMER'
                   ELSE 'AVERAGE_PERFORMER' END AS performance_category
       FROM pp0)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_days_on_hand DESC NULLS LAST, product_id) AS INTEGER) AS rank, product_id, product_name,
       avg_days_on_hand, days_since_last_sale, current_inventory, total_units_sold
FROM pp WHERE avg_days_on_hand > 60 OR days_since_last_sale > 30 QUALIFY rank <= 25
)) AS row_count
UNION ALL SELECT 'price_vs_volume' AS dataset, 'merchandising' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30')
SELECT p.product_name, AVG(CAST(s.unit_price AS DOUBLE)) AS avg_unit_price, CAST(SUM(s.quantity) AS BIGINT) AS units
FROM s JOIN products p USING (product_id) GROUP BY p.product_name HAVING SUM(s.quantity) > 5
)) AS row_count
UNION ALL SELECT 'promotion_leaderboard' AS dataset, 'merchandising' AS dashboard, (SELECT COUNT(*) FROM (
WITH perf AS (
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date IS NOT NULL AND sale_date <= DATE '2026-06-30'),
tagged AS (SELECT promotion_id, COUNT(DISTINCT transaction_id) AS promotion_transactions,
                  CAST(SUM(total_amount) AS DECIMAL(20,2)) AS promotion_revenue,
                  CAST(SUM(discount_amount) AS DECIMAL(20,2)) AS total_discount_given,
                  COUNT(DISTINCT customer_id) AS unique_customers, COUNT(DISTINCT store_id) AS participating_stores,
                  AVG(CAST(total_amount AS DOUBLE)) AS avg_transaction_value
           FROM s WHERE promotion_id IS NOT NULL GROUP BY promotion_id),
base AS (SELECT AVG(rev) AS b FROM (SELECT sale_date, CAST(SUM(total_amount) AS DOUBLE) AS rev FROM s
         WHERE promotion_id IS NULL AND sale_date >= DATE '2026-06-30' - INTERVAL 180 DAY GROUP BY sale_date)),
p AS (SELECT pr.promotion_id, pr.promotion_name, pr.promotion_type, pr.start_date, pr.end_date, pr.target_revenue, pr.budget,
             COALESCE(t.promotion_transactions, 0) AS promotion_transactions, t.promotion_revenue, t.total_discount_given,
             COALESCE(t.unique_customers, 0) AS unique_customers, COALESCE(t.participating_stores, 0) AS participating_stores,
             t.avg_transaction_value, CAST(pr.end_date - pr.start_date + 1 AS INTEGER) AS promotion_duration_days
      FROM promotions pr LEFT JOIN tagged t USING (promotion_id)
      WHERE pr.start_date BETWEEN DATE '2026-06-30' - INTERVAL 365 DAY AND DATE '2026-06-30')
SELECT p.*,
  CAST(promotion_revenue AS DOUBLE) / NULLIF(CAST(target_revenue AS DOUBLE), 0) AS revenue_vs_target,
  CAST(total_discount_given AS DOUBLE) / NULLIF(CAST(budget AS DOUBLE), 0) AS discount_vs_budget,
  CAST(promotion_revenue AS DOUBLE) / NULLIF(promotion_transactions, 0) AS revenue_per_transaction,
  CAST(promotion_revenue AS DOUBLE) / promotion_duration_days - (SELECT b FROM base) AS incremental_daily_revenue,
  CASE WHEN promotion_revenue > target_revenue * 1.1 THEN 'EXCELLENT' WHEN promotion_revenue > target_revenue * 0.9 THEN 'GOOD'
       WHEN promotion_revenue > target_revenue * 0.7 THEN 'FAIR' ELSE 'POOR' END AS performance_rating,
  CASE WHEN end_date < DATE '2026-06-30' THEN 'COMPLETED'
       WHEN start_date <= DATE '2026-06-30' AND DATE '2026-06-30' <= end_date THEN 'ACTIVE' ELSE 'SCHEDULED' END AS promotion_status
FROM p
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY promotion_revenue DESC NULLS LAST, promotion_id) AS INTEGER) AS rank, promotion_id,
       promotion_name, promotion_status, promotion_revenue, target_revenue, revenue_vs_target, performance_rating
FROM perf WHERE promotion_status IN ('ACTIVE', 'COMPLETED')
)) AS row_count
UNION ALL SELECT 'supplier_directory' AS dataset, 'supply' AS dashboard, (SELECT COUNT(*) FROM (
SELECT supplier_id, supplier_name, performance_rating, lead_time_days, payment_terms,
       CASE WHEN is_active THEN 'Active' ELSE 'Inactive' END AS status
FROM suppliers
)) AS row_count
UNION ALL SELECT 'headline_kpis' AS dataset, 'executive' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30')
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue, COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT customer_id) AS customers, CAST(ROUND(AVG(total_amount), 2) AS DECIMAL(20,2)) AS avg_line_amount
FROM s
)) AS row_count
UNION ALL SELECT 'region_attainment' AS dataset, 'executive' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
d AS (SELECT store_id, sale_date, SUM(total_amount) AS revenue FROM s GROUP BY store_id, sale_date),
p AS (SELECT store_id, AVG(CAST(revenue AS DOUBLE)) AS avg_daily_sales FROM d GROUP BY store_id),
b AS (SELECT st.region, p.avg_daily_sales,
             p.avg_daily_sales / CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END AS r
      FROM stores st LEFT JOIN p USING (store_id))
SELECT region, COUNT(*) AS stores, AVG(avg_daily_sales) AS avg_daily_sales, AVG(r) * 100 AS attainment_pct FROM b GROUP BY region
)) AS row_count
UNION ALL SELECT 'top_stores' AS dataset, 'executive' AS dashboard, (SELECT COUNT(*) FROM (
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
)) AS row_count
UNION ALL SELECT 'monthly_revenue' AS dataset, 'executive' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2025-06-30' AND DATE '2026-06-30')
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
       COUNT(DISTINCT transaction_id) AS transactions
FROM s GROUP BY 1
)) AS row_count
UNION ALL SELECT 'segment_distribution' AS dataset, 'executive' AS dashboard, (SELECT COUNT(*) FROM (
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2026-06-30' - INTERVAL 365 DAY AND DATE '2026-06-30'),
a AS (SELECT customer_id, COUNT(DISTINCT transaction_id) AS n, SUM(total_amount) AS spent,
             CAST(DATE '2026-06-30' - MAX(sale_date) AS INTEGER) AS r FROM s GROUP BY customer_id),
b AS (SELECT a.* FROM a JOIN customers c USING (customer_id))
SELECT CASE WHEN spent >= 1000 AND r <= 30 THEN 'VIP_ACTIVE' WHEN spent >= 500 AND r <= 60 THEN 'HIGH_VALUE'
            WHEN n >= 10 AND r <= 90 THEN 'FREQUENT_BUYER' WHEN r > 180 THEN 'AT_RISK' WHEN r > 90 THEN 'DORMANT'
            WHEN n <= 2 THEN 'NEW_CUSTOMER' ELSE 'REGULAR' END AS customer_segment,
       COUNT(*) AS customers, AVG(CAST(spent AS DOUBLE)) AS avg_spent
FROM b GROUP BY 1
)) AS row_count
UNION ALL SELECT 'store_directory' AS dataset, 'store' AS dashboard, (SELECT COUNT(*) FROM (
SELECT s.store_id, s.store_name, s.region, c.region_stores
FROM stores s JOIN (SELECT region, COUNT(*) AS region_stores FROM stores GROUP BY region) c USING (region)
WHERE s.status = 'Active'
)) AS row_count
