-- Quarter-to-date mix of level-2 categories with shares, margin, reach, rank and previous quarter.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'),
l AS (SELECT s.*, c.category_id, c.category_name, p.unit_cost FROM s JOIN products p USING (product_id)
      JOIN categories c ON c.category_id = p.category_id AND c.category_level = 2),
g AS (SELECT category_id, category_name,
             SUM(total_amount) FILTER (WHERE sale_date >= DATE '2026-04-01') AS revenue,
             SUM(total_amount - unit_cost * quantity) FILTER (WHERE sale_date >= DATE '2026-04-01') AS profit,
             CAST(SUM(quantity) FILTER (WHERE sale_date >= DATE '2026-04-01') AS BIGINT) AS units,
             COUNT(DISTINCT store_id) FILTER (WHERE sale_date >= DATE '2026-04-01') AS stores,
             COUNT(*) FILTER (WHERE sale_date >= DATE '2026-04-01') AS n,
             SUM(total_amount) FILTER (WHERE sale_date < DATE '2026-04-01') AS prev_quarter_revenue
      FROM l GROUP BY category_id, category_name),
lp AS (SELECT category_id, AVG(CAST(retail_price AS DOUBLE)) AS avg_list_price FROM products GROUP BY category_id)
SELECT g.category_id, category_name, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(profit AS DECIMAL(20,2)) AS profit,
       CAST(revenue AS DOUBLE) * 100 / SUM(CAST(revenue AS DOUBLE)) OVER () AS share_pct,
       CAST(profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) * 100 AS margin_pct, units, stores, lp.avg_list_price,
       CAST(RANK() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank, CAST(prev_quarter_revenue AS DECIMAL(20,2)) AS prev_quarter_revenue,
       CASE WHEN CAST(revenue AS DOUBLE) * 100 / SUM(CAST(revenue AS DOUBLE)) OVER () >= 15 THEN 'Major Category'
            WHEN CAST(revenue AS DOUBLE) * 100 / SUM(CAST(revenue AS DOUBLE)) OVER () >= 10 THEN 'Core Category'
            WHEN CAST(revenue AS DOUBLE) * 100 / SUM(CAST(revenue AS DOUBLE)) OVER () >= 5 THEN 'Supporting Category' ELSE 'Niche Category' END AS role
FROM g LEFT JOIN lp USING (category_id) WHERE n > 0
