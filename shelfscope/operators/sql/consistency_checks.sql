-- Rows that name an unknown store, product and so on, and rows whose amounts or dates don't add up.
WITH refs AS (
SELECT 'sales_transactions.store_id' AS check_id, COUNT(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM stores)) AS error_count FROM sales_transactions
UNION ALL SELECT 'sales_transactions.product_id', COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) FROM sales_transactions
UNION ALL SELECT 'sales_transactions.customer_id', COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) FROM sales_transactions
UNION ALL SELECT 'sales_transactions.promotion_id', COUNT(*) FILTER (WHERE promotion_id NOT IN (SELECT promotion_id FROM promotions)) FROM sales_transactions
UNION ALL SELECT 'inventory_snapshots.store_id', COUNT(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM stores)) FROM inventory_snapshots
UNION ALL SELECT 'inventory_snapshots.product_id', COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) FROM inventory_snapshots
UNION ALL SELECT 'products.category_id', COUNT(*) FILTER (WHERE category_id NOT IN (SELECT category_id FROM categories)) FROM products
UNION ALL SELECT 'products.supplier_id', COUNT(*) FILTER (WHERE supplier_id NOT IN (SELECT supplier_id FROM suppliers)) FROM products
UNION ALL SELECT 'categories.parent_category_id', COUNT(*) FILTER (WHERE parent_category_id NOT IN (SELECT category_id FROM categories)) FROM categories
UNION ALL SELECT 'customers.preferred_store_id', COUNT(*) FILTER (WHERE preferred_store_id NOT IN (SELECT store_id FROM stores)) FROM customers
), vals AS (
SELECT 'sales_transactions.total_amount' AS check_id, COUNT(*) FILTER (WHERE ABS(total_amount - (unit_price * quantity
       - COALESCE(discount_amount, 0) + COALESCE(tax_amount, 0))) > 0.01) AS error_count FROM sales_transactions
UNION ALL SELECT 'sales_transactions.sale_date', COUNT(*) FILTER (WHERE sale_date IS NULL
       OR CAST(sale_date AS DATE) <> CAST(sale_timestamp AT TIME ZONE 'UTC' AS DATE)) FROM sales_transactions
UNION ALL SELECT 'inventory_snapshots.ending_inventory', COUNT(*) FILTER (WHERE ending_inventory IS NULL OR ending_inventory <>
       GREATEST(0, COALESCE(beginning_inventory, 0) + COALESCE(received_quantity, 0) - COALESCE(sold_quantity, 0)
                   - COALESCE(transferred_out, 0) + COALESCE(transferred_in, 0) - COALESCE(shrinkage, 0))) FROM inventory_snapshots
)
SELECT check_id, SPLIT_PART(check_id, '.', 1) AS table_name, kind AS check_type, error_count, error_count = 0 AS check_result
FROM (SELECT *, 'REFERENCE' AS kind FROM refs UNION ALL SELECT *, 'VALUE' FROM vals)
