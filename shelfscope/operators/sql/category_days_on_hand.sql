-- Per category: mean days on hand over latest positions and stocked products.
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
