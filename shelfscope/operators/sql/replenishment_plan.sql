-- Order proposals from the latest snapshot covering lead-time demand above reorder point.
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
       FROM pp0), cur AS (SELECT * FROM inv WHERE inventory_date = (SELECT MAX(inventory_date) FROM inv)),
x AS (SELECT c.store_id, c.product_id, p.supplier_id, c.ending_inventory, c.reorder_point, pp.units_per_day AS daily_velocity,
             su.lead_time_days
      FROM cur c JOIN products p USING (product_id) JOIN suppliers su ON su.supplier_id = p.supplier_id
      JOIN pp ON pp.product_id = c.product_id),
y AS (SELECT *, CASE WHEN daily_velocity > 0 THEN GREATEST(0, reorder_point + daily_velocity * lead_time_days - ending_inventory) ELSE 0 END
              AS order_qty FROM x)
SELECT y.store_id, y.product_id, y.supplier_id, y.ending_inventory, y.reorder_point, y.daily_velocity, y.lead_time_days,
       CAST(y.order_qty AS DOUBLE) AS order_qty, y.order_qty * CAST(p.unit_cost AS DOUBLE) AS order_value,
       y.ending_inventory / NULLIF(y.daily_velocity, 0) AS days_to_stockout,
       CASE WHEN y.ending_inventory / NULLIF(y.daily_velocity, 0) <= lead_time_days THEN 'Urgent'
            WHEN y.ending_inventory / NULLIF(y.daily_velocity, 0) <= lead_time_days * 1.5 THEN 'High Priority'
            WHEN y.ending_inventory <= y.reorder_point THEN 'Normal Priority' ELSE 'No Action Needed' END AS urgency,
       CASE WHEN y.ending_inventory / NULLIF(y.daily_velocity, 0) <= 3 THEN 'Express Delivery'
            WHEN y.ending_inventory / NULLIF(y.daily_velocity, 0) <= 7 THEN 'Expedited' ELSE 'Standard' END AS shipping
FROM y JOIN products p USING (product_id) WHERE y.order_qty > 0
