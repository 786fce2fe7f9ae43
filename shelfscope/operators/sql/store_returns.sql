-- Per store, the ten products with the highest returned value over 30 days.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 30 DAY AND DATE '2026-06-30' AND return_flag),
a AS (SELECT s.store_id, s.product_id, p.product_name, p.sku, COUNT(*) AS return_count,
             CAST(SUM(s.total_amount) AS DECIMAL(20,2)) AS returned_value, MAX(s.sale_date) AS last_return_date
      FROM s JOIN products p USING (product_id) GROUP BY ALL)
SELECT store_id, CAST(ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY returned_value DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, sku, return_count, returned_value, CAST(returned_value AS DOUBLE) / return_count AS avg_return_value,
       last_return_date
FROM a QUALIFY rank <= 10
