-- Mean unit price against units sold per product name over 30 days, for names selling more than five units.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30')
SELECT p.product_name, AVG(CAST(s.unit_price AS DOUBLE)) AS avg_unit_price, CAST(SUM(s.quantity) AS BIGINT) AS units
FROM s JOIN products p USING (product_id) GROUP BY p.product_name HAVING SUM(s.quantity) > 5
