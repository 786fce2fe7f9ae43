-- Per product: mean chain stock over 30 days, 90-day units, annual turns, class and category comparison.
WITH inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30'),
d AS (SELECT product_id, inventory_date, SUM(ending_inventory) AS total FROM inv GROUP BY 1, 2),
st AS (SELECT product_id, AVG(CAST(total AS DOUBLE)) AS avg_stock FROM d GROUP BY 1),
u AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_90d FROM (SELECT DISTINCT * FROM sales_transactions
      WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30') GROUP BY 1),
x AS (SELECT st.product_id, p.category_id, st.avg_stock, st.avg_stock * CAST(p.unit_cost AS DOUBLE) AS stock_value,
             COALESCE(u.units_90d, 0) AS units_90d, COALESCE(u.units_90d, 0) * 4 / NULLIF(st.avg_stock, 0) AS annual_turns
      FROM st JOIN products p USING (product_id) LEFT JOIN u USING (product_id)),
y AS (SELECT *, CASE WHEN annual_turns >= 8 THEN 'Fast Moving' WHEN annual_turns >= 4 THEN 'Medium Velocity' WHEN annual_turns >= 2 THEN 'Slow Moving'
                     ELSE 'Very Slow' END AS turn_class, AVG(annual_turns) OVER (PARTITION BY category_id) AS category_avg_turns FROM x)
SELECT *, CASE WHEN annual_turns > category_avg_turns * 1.2 THEN 'Above Average' WHEN annual_turns < category_avg_turns * 0.8 THEN 'Below Average'
               ELSE 'Average' END AS vs_category FROM y
