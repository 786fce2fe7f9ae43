-- Four efficiency rows against their cuts: sales per sq ft, stock turnover, in-stock rate, transaction value.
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
s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date <= DATE '2026-06-30'),
v AS (SELECT (SELECT CAST(SUM(total_amount) AS DOUBLE) FROM s) AS r, (SELECT COUNT(DISTINCT transaction_id) FROM s) AS tx,
             (SELECT CAST(SUM(square_footage) AS DOUBLE) FROM stores) AS area,
             (SELECT CAST(SUM(i.ending_inventory * p.unit_cost) AS DOUBLE) FROM inv i LEFT JOIN products p USING (product_id)
              WHERE i.inventory_date = (SELECT MAX(inventory_date) FROM inv)) AS stock,
             (SELECT (1 - COUNT(*) FILTER (WHERE alert_type = 'STOCKOUT') / COUNT(*)) * 100 FROM status) AS instock),
m AS (SELECT 'Sales per Sq Ft' AS metric, 4 * r / NULLIF(area, 0) AS value, 400.0 AS exceeding_cut, 350.0 AS meeting_cut FROM v
      UNION ALL SELECT 'Inventory Turnover', 4 * r / NULLIF(stock, 0), 6.0, 5.0 FROM v
      UNION ALL SELECT 'In-Stock Rate', instock, 95.0, 90.0 FROM v
      UNION ALL SELECT 'Average Transaction Value', r / NULLIF(tx, 0), 45.0, 40.0 FROM v)
SELECT *, CASE WHEN value >= exceeding_cut THEN 'Exceeding' WHEN value >= meeting_cut THEN 'Meeting' ELSE 'Below Target' END AS status FROM m
