-- Per product sold in the last 90 days: sales, profit, margin, velocity, current chain stock and a class.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
a AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_units_sold, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
             CAST(SUM(discount_amount) AS DECIMAL(20,2)) AS total_discounts, COUNT(DISTINCT transaction_id) AS transaction_count,
             COUNT(DISTINCT customer_id) AS unique_customers, COUNT(DISTINCT store_id) AS stores_sold_in,
             AVG(CASE WHEN quantity <> 0 THEN CAST(total_amount AS DOUBLE) / quantity END) AS avg_selling_price,
             MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date, COUNT(DISTINCT sale_date) AS active_sales_days
      FROM s GROUP BY product_id),
inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date <= DATE '2026-06-30'),
snap AS (SELECT product_id, CAST(SUM(ending_inventory) AS BIGINT) AS current_inventory,
                AVG(CAST(days_on_hand AS DOUBLE)) AS avg_days_on_hand, COUNT(*) FILTER (WHERE stockout_flag) AS stockout_stores
         FROM inv WHERE inventory_date = (SELECT MAX(inventory_date) FROM inv) GROUP BY product_id),
j AS (SELECT p.product_id, p.product_name, p.category_id, p.retail_price, a.* EXCLUDE (product_id),
             CAST(a.total_revenue - p.unit_cost * a.total_units_sold AS DECIMAL(20,2)) AS gross_profit,
             COALESCE(snap.current_inventory, 0) AS current_inventory, COALESCE(snap.avg_days_on_hand, 0) AS avg_days_on_hand,
             COALESCE(snap.stockout_stores, 0) AS stockout_stores
      FROM products p JOIN a USING (product_id) LEFT JOIN snap USING (product_id))
SELECT product_id, product_name, category_id, retail_price, total_units_sold, total_revenue, total_discounts,
       transaction_count, unique_customers, stores_sold_in, avg_selling_price, first_sale_date, last_sale_date,
       active_sales_days, gross_profit,
       CASE WHEN total_revenue <> 0 THEN CAST(gross_profit AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS margin_percentage,
       CAST(total_units_sold AS DOUBLE) / active_sales_days AS units_per_day,
       CAST(DATE '2026-06-30' - last_sale_date AS INTEGER) AS days_since_last_sale,
       current_inventory, avg_days_on_hand, stockout_stores,
       CASE WHEN total_units_sold = 0 THEN 'NO_SALES'
            WHEN total_units_sold > 100 AND total_revenue > 5000 THEN 'TOP_PERFORMER'
            WHEN total_units_sold > 50 AND total_revenue > 2000 THEN 'GOOD_PERFORMER'
            WHEN total_units_sold < 10 OR total_revenue < 500 THEN 'POOR_PERFORMER'
            ELSE 'AVERAGE_PERFORMER' END AS performance_category
FROM j
