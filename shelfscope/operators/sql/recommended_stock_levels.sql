-- Safety stock and reorder point from 30 days of demand and the supplier's lead time, beside the present levels.
WITH inv AS (SELECT DISTINCT * FROM inventory_snapshots
             WHERE inventory_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30' AND sold_quantity IS NOT NULL),
demand AS (SELECT store_id, product_id, AVG(sold_quantity) AS daily_demand, STDDEV_SAMP(sold_quantity) AS demand_sd
           FROM inv GROUP BY ALL HAVING COUNT(*) >= 7),
latest AS (SELECT store_id, product_id, safety_stock, reorder_point FROM inv
           QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY inventory_date DESC) = 1)
SELECT store_id, product_id, lead_time_days, daily_demand, demand_sd, l.safety_stock, l.reorder_point,
       1.645 * demand_sd * SQRT(lead_time_days) AS recommended_safety_stock,
       daily_demand * lead_time_days + 1.645 * demand_sd * SQRT(lead_time_days) AS recommended_reorder_point
FROM demand JOIN latest l USING (store_id, product_id) JOIN products p USING (product_id)
JOIN suppliers s ON s.supplier_id = p.supplier_id AND s.lead_time_days IS NOT NULL
