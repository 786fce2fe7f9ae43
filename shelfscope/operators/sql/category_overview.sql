-- Per level-2 category and department: product counts by class, stockouts, revenue, profit, margin, cover.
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
SELECT c.category_id, c.category_name, d.category_name AS department_name,
       COALESCE((SELECT COUNT(*) FROM products x WHERE x.category_id = c.category_id), 0) AS products,
       COUNT(pp.product_id) FILTER (WHERE performance_category = 'TOP_PERFORMER') AS top_performers,
       COUNT(pp.product_id) FILTER (WHERE performance_category = 'POOR_PERFORMER') AS poor_performers,
       COUNT(pp.product_id) FILTER (WHERE stockout_stores > 0) AS stockout_products,
       CAST(SUM(total_revenue) AS DECIMAL(20,2)) AS revenue, CAST(SUM(gross_profit) AS DECIMAL(20,2)) AS profit,
       CAST(SUM(total_units_sold) AS BIGINT) AS units, AVG(margin_percentage) AS avg_margin, AVG(avg_days_on_hand) AS avg_days_on_hand
FROM categories c LEFT JOIN categories d ON d.category_id = c.parent_category_id LEFT JOIN pp ON pp.category_id = c.category_id
WHERE c.category_level = 2 GROUP BY c.category_id, c.category_name, d.category_name
