-- Per store, the ten products with the highest 30-day revenue.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30'),
a AS (SELECT s.store_id, s.product_id, p.product_name, p.sku, c.category_name, CAST(SUM(s.quantity) AS BIGINT) AS units,
             CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS revenue,
             AVG(CASE WHEN s.quantity <> 0 THEN CAST(s.total_amount AS DOUBLE) / s.quantity END) AS avg_selling_price,
             COUNT(DISTINCT s.customer_id) AS customers,
             CAST(SUM(s.total_amount - p.unit_cost * s.quantity) AS DECIMAL(20,2)) AS profit
      FROM s JOIN products p USING (product_id) LEFT JOIN categories c ON c.category_id = p.category_id GROUP BY ALL)
SELECT store_id, CAST(ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, sku, category_name, units, revenue, avg_selling_price, customers, profit
FROM a QUALIFY rank <= 10
