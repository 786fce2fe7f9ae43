-- Per store and category name over 30 days: products, units, revenue, price, profit, margin.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30'),
a AS (SELECT s.store_id, c.category_name, COUNT(DISTINCT s.product_id) AS products, CAST(SUM(s.quantity) AS BIGINT) AS units,
             CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS revenue,
             AVG(CASE WHEN s.quantity <> 0 THEN CAST(s.total_amount AS DOUBLE) / s.quantity END) AS avg_selling_price,
             CAST(SUM(s.total_amount - p.unit_cost * s.quantity) AS DECIMAL(20,2)) AS profit
      FROM s JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id GROUP BY ALL)
SELECT *, CAST(profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) * 100 AS margin_pct FROM a
