-- Per level-2 category: cost, price, margin, lead time, cost of goods, carrying cost and a finding.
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
       FROM pp0), x AS (SELECT p.product_id, p.category_id, c.category_name, p.supplier_id, CAST(p.unit_cost AS DOUBLE) AS cost,
             CAST(p.retail_price AS DOUBLE) AS price, su.lead_time_days, COALESCE(pp.total_units_sold, 0) AS units,
             COALESCE(pp.current_inventory, 0) AS stock
      FROM products p JOIN categories c ON c.category_id = p.category_id AND c.category_level = 2
      LEFT JOIN suppliers su ON su.supplier_id = p.supplier_id LEFT JOIN pp ON pp.product_id = p.product_id),
g AS (SELECT category_id, category_name, COUNT(*) AS products, AVG(cost) AS avg_unit_cost, AVG(price) AS avg_retail_price,
             AVG(price - cost) AS avg_margin, AVG((price - cost) / NULLIF(price, 0) * 100) AS avg_margin_pct,
             AVG(CAST(lead_time_days AS DOUBLE)) AS avg_lead_time, COUNT(DISTINCT supplier_id) AS suppliers,
             COALESCE(SUM(units * cost), 0) AS cost_of_goods, COALESCE(SUM(stock * cost), 0) * 0.02 AS monthly_carrying_cost
      FROM x GROUP BY category_id, category_name)
SELECT *,
  CASE WHEN suppliers = 1 THEN 'Single source risk - consider alternatives' WHEN avg_margin_pct < 25 THEN 'Low margin - negotiate better terms'
       WHEN avg_lead_time > 21 THEN 'Long lead time - find faster suppliers'
       WHEN monthly_carrying_cost > 10000 THEN 'High carrying cost - optimize inventory' ELSE 'Optimized' END AS finding,
  CASE WHEN avg_margin_pct < 25 THEN cost_of_goods * 0.05 WHEN monthly_carrying_cost > 10000 THEN monthly_carrying_cost * 0.3 ELSE 0 END
    AS potential_monthly_savings
FROM g
