-- Each active product's price against its category's mean and median active price.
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
       FROM pp0), act AS (SELECT product_id, product_name, category_id, retail_price FROM products WHERE is_active AND retail_price IS NOT NULL),
st AS (SELECT category_id, AVG(CAST(retail_price AS DOUBLE)) AS category_avg_price,
              quantile_cont(CAST(retail_price AS DOUBLE), 0.5) AS category_median_price FROM act GROUP BY category_id)
SELECT a.product_id, a.product_name, a.category_id, a.retail_price, st.category_avg_price, st.category_median_price,
       CAST(a.retail_price AS DOUBLE) - st.category_avg_price AS price_gap,
       (CAST(a.retail_price AS DOUBLE) - st.category_avg_price) / NULLIF(st.category_avg_price, 0) * 100 AS price_gap_pct,
       pp.total_units_sold, pp.margin_percentage,
       CASE WHEN CAST(a.retail_price AS DOUBLE) / st.category_avg_price > 1.2 THEN 'Premium Pricing'
            WHEN CAST(a.retail_price AS DOUBLE) / st.category_avg_price > 1.1 THEN 'Above Market'
            WHEN CAST(a.retail_price AS DOUBLE) / st.category_avg_price < 0.8 THEN 'Value Pricing'
            WHEN CAST(a.retail_price AS DOUBLE) / st.category_avg_price < 0.9 THEN 'Below Market' ELSE 'Market Rate' END AS price_position
FROM act a JOIN st USING (category_id) LEFT JOIN pp USING (product_id)
