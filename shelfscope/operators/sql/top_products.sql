-- The 20 product names with the highest 30-day revenue, with units; ties by name.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30'),
n AS (SELECT p.product_name, CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS revenue, CAST(SUM(s.quantity) AS BIGINT) AS units
      FROM s JOIN products p USING (product_id) GROUP BY p.product_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, product_name) AS INTEGER) AS rank, product_name, revenue, units
FROM n QUALIFY rank <= 20
