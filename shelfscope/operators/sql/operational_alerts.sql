-- Two threshold alerts: critical stock items and stores far below target.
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
)
SELECT 'critical_inventory' AS alert, COUNT(*) AS count, 10 AS threshold, COUNT(*) > 10 AS raised FROM status WHERE priority = 'CRITICAL'
UNION ALL SELECT 'stores_below_target', COUNT(*), 2, COUNT(*) > 2 FROM sp WHERE sales_vs_target_ratio < 0.8
