-- Quarter-to-date results per region: stores, revenue, profit, margin, productivity, attainment and ranks.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date IS NOT NULL AND sale_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'),
l AS (SELECT s.*, p.category_id, p.unit_cost, st.region, st.square_footage
      FROM s JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id JOIN stores st ON st.store_id = s.store_id),
ps AS (SELECT region, store_id, SUM(total_amount) AS rev, SUM(total_amount - unit_cost * quantity) AS gp,
              ANY_VALUE(square_footage) AS area FROM l GROUP BY region, store_id),
d AS (SELECT region, sale_date, store_id, category_id, SUM(total_amount) AS ts, COUNT(DISTINCT transaction_id) AS tc FROM l GROUP BY ALL),
spt AS (SELECT region, AVG(CAST(ts AS DOUBLE) / tc) AS avg_sales_per_transaction FROM d GROUP BY region),
g AS (SELECT region, COUNT(*) AS stores, CAST(SUM(rev) AS DECIMAL(20,2)) AS revenue, CAST(SUM(gp) AS DECIMAL(20,2)) AS profit,
             SUM(area) AS area FROM ps GROUP BY region)
SELECT g.region, stores, revenue, profit, CAST(profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) * 100 AS margin_pct,
       35 AS margin_target, CAST(revenue AS DOUBLE) / stores AS revenue_per_store, CAST(revenue AS DOUBLE) / NULLIF(area, 0) AS revenue_per_sqft,
       spt.avg_sales_per_transaction, CAST(stores * 150000 AS BIGINT) AS target, CAST(revenue AS DOUBLE) / (stores * 150000) AS attainment,
       CASE WHEN CAST(revenue AS DOUBLE) / (stores * 150000) >= 1.1 THEN 'Exceeding' WHEN CAST(revenue AS DOUBLE) / (stores * 150000) >= 1.0 THEN 'Meeting'
            WHEN CAST(revenue AS DOUBLE) / (stores * 150000) >= 0.9 THEN 'Close' ELSE 'Below Target' END AS status,
       CAST(RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(RANK() OVER (ORDER BY CAST(profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) DESC NULLS LAST) AS INTEGER) AS margin_rank,
       CAST(RANK() OVER (ORDER BY CAST(revenue AS DOUBLE) / stores DESC NULLS LAST) AS INTEGER) AS per_store_rank
FROM g LEFT JOIN spt USING (region)
