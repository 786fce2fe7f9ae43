-- Per level-2 category: stock, revenue, days on hand, turnover, slow movers, stockouts, dead stock.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
a AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_units_sold, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
             COUNT(DISTINCT sale_date) AS active_sales_days, MAX(sale_date) AS last_sale_date, COUNT(DISTINCT transaction_id) AS transaction_count
      FROM s GROUP BY product_id),
ever AS (SELECT product_id, MAX(sale_date) AS last_ever FROM sales_transactions
          WHERE sale_date IS NOT NULL AND sale_date <= DATE '2026-06-30' GROUP BY product_id),
inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date <= DATE '2026-06-30'),
snap AS (SELECT product_id, CAST(SUM(ending_inventory) AS BIGINT) AS current_inventory,
                AVG(CAST(days_on_hand AS DOUBLE)) AS avg_days_on_hand, COUNT(*) FILTER (WHERE stockout_flag) AS stockout_stores
         FROM inv WHERE inventory_date = (SELECT MAX(inventory_date) FROM inv) GROUP BY product_id),
pp0 AS (SELECT p.product_id, p.product_name, p.category_id, p.retail_price, p.unit_cost, p.supplier_id, p.is_active, p.launch_date,
               COALESCE(a.total_units_sold, 0) AS total_units_sold, COALESCE(a.total_revenue, 0) AS total_revenue,
               COALESCE(a.transaction_count, 0) AS transaction_count,
               CAST(COALESCE(a.total_revenue, 0) - p.unit_cost * COALESCE(a.total_units_sold, 0) AS DECIMAL(20,2)) AS gross_profit,
               CAST(COALESCE(a.total_units_sold, 0) AS DOUBLE) / NULLIF(COALESCE(a.active_sales_days, 0), 0) AS units_per_day,
               CAST(DATE '2026-06-30' - COALESCE(a.last_sale_date, ever.last_ever) AS INTEGER) AS days_since_last_sale,
               COALESCE(snap.current_inventory, 0) AS current_inventory, COALESCE(snap.avg_days_on_hand, 0) AS avg_days_on_hand,
               COALESCE(snap.stockout_stores, 0) AS stockout_stores
        FROM products p LEFT JOIN a USING (product_id) LEFT JOIN ever USING (product_id) LEFT JOIN snap USING (product_id)),
pp AS (SELECT *, CAST(gross_profit AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) AS margin_percentage,
              CASE WHEN total_units_sold = 0 THEN 'NO_SALES'
                   WHEN total_units_sold > 100 AND total_revenue > 5000 THEN 'TOP_PERFORMER'
                   WHEN total_units_sold > 50 AND total_revenue > 2000 THEN 'GOOD_PERFORMER'
                   WHEN total_units_sold < 10 OR total_revenue < 500 THEN 'POOR_PERFORMER'
                   ELSE 'AVERAGE_PERFORMER' END AS performance_category
       FROM pp0)
SELECT c.category_id, c.category_name, COUNT(*) AS products, CAST(SUM(current_inventory) AS BIGINT) AS stock_units,
       CAST(SUM(total_revenue) AS DECIMAL(20,2)) AS revenue, AVG(avg_days_on_hand) AS avg_days_on_hand,
       CAST(SUM(total_units_sold) AS DOUBLE) / NULLIF(SUM(current_inventory), 0) AS turnover,
       COUNT(*) FILTER (WHERE avg_days_on_hand > 60) AS slow_movers,
       CAST(COALESCE(SUM(current_inventory) FILTER (WHERE avg_days_on_hand > 60), 0) AS BIGINT) AS slow_units,
       COUNT(*) FILTER (WHERE stockout_stores > 0) AS stockout_products, COUNT(*) FILTER (WHERE total_units_sold = 0) AS dead_stock,
       CASE WHEN AVG(avg_days_on_hand) > 60 THEN 'Overstocked' WHEN AVG(avg_days_on_hand) > 30 THEN 'Normal'
            WHEN AVG(avg_days_on_hand) > 15 THEN 'Lean' ELSE 'Understocked' END AS stock_status
FROM pp JOIN categories c ON c.category_id = pp.category_id AND c.category_level = 2 GROUP BY c.category_id, c.category_name
