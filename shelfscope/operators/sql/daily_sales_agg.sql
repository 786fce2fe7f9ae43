-- Per day, store and category: volume, revenue, discount, tax, returns, profit and promotions (all history to the reporting date).
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date IS NOT NULL AND sale_date <= DATE '2026-06-30'),
l AS (SELECT s.*, p.category_id, p.unit_cost FROM s JOIN products p USING (product_id))
SELECT l.sale_date, l.store_id, st.store_name, st.region, st.district, l.category_id, c.category_name, c.parent_category_id,
       COUNT(DISTINCT l.transaction_id) AS transaction_count, COUNT(DISTINCT l.customer_id) AS unique_customers,
       CAST(SUM(l.quantity) AS BIGINT) AS total_quantity, CAST(SUM(l.total_amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(COALESCE(SUM(l.discount_amount), 0) AS DECIMAL(20,2)) AS total_discounts,
       CAST(COALESCE(SUM(l.tax_amount), 0) AS DECIMAL(20,2)) AS total_tax,
       AVG(CAST(l.total_amount AS DOUBLE)) AS avg_transaction_value,
       CAST(SUM(CASE WHEN l.return_flag THEN l.total_amount ELSE 0 END) AS DECIMAL(20,2)) AS returns_amount,
       COUNT(*) FILTER (WHERE l.return_flag) AS returns_count,
       CAST(SUM(l.total_amount - l.unit_cost * l.quantity) AS DECIMAL(20,2)) AS gross_profit,
       COUNT(DISTINCT CASE WHEN l.promotion_id IS NOT NULL THEN l.transaction_id END) AS promotional_transactions
FROM l JOIN stores st USING (store_id) JOIN categories c USING (category_id)
GROUP BY ALL
