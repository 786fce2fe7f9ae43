-- One row of alert counters over the latest store-product positions.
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
