-- Monthly sales per level-2 category, season and seasonal flag over the last twelve months.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2025-06-30' AND DATE '2026-06-30')
SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS month, c.category_id, ANY_VALUE(c.category_name) AS category_name, p.season, p.is_seasonal,
       CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS revenue, CAST(SUM(s.quantity) AS BIGINT) AS units,
       AVG(CASE WHEN s.quantity <> 0 THEN CAST(s.total_amount AS DOUBLE) / s.quantity END) AS avg_selling_price,
       COUNT(DISTINCT s.store_id) AS stores, COUNT(DISTINCT s.customer_id) AS customers,
       CAST(SUM(s.total_amount - p.unit_cost * s.quantity) AS DECIMAL(20,2)) AS profit
FROM s JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id AND c.category_level = 2
GROUP BY 1, c.category_id, p.season, p.is_seasonal
