-- Stacked supply-chain KPI rows: stock value, availability, turns, on-time delivery and cost of goods.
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
inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date <= DATE '2026-06-30'),
d1 AS (SELECT MAX(inventory_date) AS d FROM inv),
d2 AS (SELECT MAX(inventory_date) AS d FROM inv WHERE inventory_date < (SELECT d FROM d1)),
val AS (SELECT CAST(SUM(i.ending_inventory * p.unit_cost) FILTER (WHERE i.inventory_date = (SELECT d FROM d1)) AS DOUBLE) AS cur,
               CAST(SUM(i.ending_inventory * p.unit_cost) FILTER (WHERE i.inventory_date = (SELECT d FROM d2)) AS DOUBLE) AS prev
        FROM inv i LEFT JOIN products p USING (product_id)),
units AS (SELECT product_id, SUM(quantity) AS u FROM (SELECT DISTINCT * FROM sales_transactions
          WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30') GROUP BY 1),
stock AS (SELECT product_id, SUM(ending_inventory) AS st FROM inv WHERE inventory_date = (SELECT d FROM d1) GROUP BY 1),
turns AS (SELECT AVG(CASE WHEN st = 0 THEN 0.0 ELSE COALESCE(u, 0) * 4.0 / st END) AS cur FROM stock LEFT JOIN units USING (product_id)),
deliv AS (SELECT i.*, su.lead_time_days FROM inv i LEFT JOIN products p USING (product_id) LEFT JOIN suppliers su ON su.supplier_id = p.supplier_id
          WHERE i.received_quantity > 0 AND i.inventory_date >= DATE '2026-06-30' - INTERVAL 30 DAY),
ontime AS (SELECT COUNT(*) FILTER (WHERE COALESCE(inventory_date - ordered_date <= lead_time_days, false)) * 100.0 / NULLIF(COUNT(*), 0) AS cur FROM deliv),
cogs AS (SELECT CAST(SUM(p.unit_cost * s.quantity) FILTER (WHERE s.sale_date >= DATE '2026-06-01') AS DOUBLE) AS cur,
                CAST(SUM(p.unit_cost * s.quantity) FILTER (WHERE s.sale_date < DATE '2026-06-01') AS DOUBLE) AS prev
         FROM (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-05-01' AND DATE '2026-06-30') s
         JOIN products p USING (product_id)),
k AS (SELECT 'Inventory Value' AS kpi, cur AS current_value, prev AS previous_value, CAST(NULL AS DOUBLE) AS target FROM val
      UNION ALL SELECT 'Availability %', (1 - COUNT(*) FILTER (WHERE alert_type = 'STOCKOUT') / COUNT(*)) * 100, NULL, 95.0 FROM status
      UNION ALL SELECT 'Inventory Turns', cur, NULL, 6.0 FROM turns
      UNION ALL SELECT 'On-Time Delivery %', cur, NULL, 95.0 FROM ontime
      UNION ALL SELECT 'Cost of Goods', cur, prev, NULL FROM cogs)
SELECT kpi, current_value, previous_value,
       CASE WHEN previous_value > 0 THEN (current_value - previous_value) / previous_value * 100 END AS change_pct, target FROM k
