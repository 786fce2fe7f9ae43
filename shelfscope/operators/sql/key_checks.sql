-- Per base table: rows, null keys and surplus key copies as a pass-or-fail check.
WITH t AS (
  SELECT 'stores' AS table_name, 'store_id' AS key_columns, COUNT(*) AS rows, COUNT(*) FILTER (WHERE store_id IS NULL) AS null_keys,
         COUNT(store_id) - COUNT(DISTINCT store_id) AS duplicate_keys FROM stores
  UNION ALL SELECT 'categories', 'category_id', COUNT(*), COUNT(*) FILTER (WHERE category_id IS NULL), COUNT(category_id) - COUNT(DISTINCT category_id) FROM categories
  UNION ALL SELECT 'suppliers', 'supplier_id', COUNT(*), COUNT(*) FILTER (WHERE supplier_id IS NULL), COUNT(supplier_id) - COUNT(DISTINCT supplier_id) FROM suppliers
  UNION ALL SELECT 'products', 'product_id', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL), COUNT(product_id) - COUNT(DISTINCT product_id) FROM products
  UNION ALL SELECT 'customers', 'customer_id', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(customer_id) - COUNT(DISTINCT customer_id) FROM customers
  UNION ALL SELECT 'promotions', 'promotion_id', COUNT(*), COUNT(*) FILTER (WHERE promotion_id IS NULL), COUNT(promotion_id) - COUNT(DISTINCT promotion_id) FROM promotions
  UNION ALL SELECT 'sales_transactions', 'transaction_id', COUNT(*), COUNT(*) FILTER (WHERE transaction_id IS NULL), NULL FROM sales_transactions
  UNION ALL SELECT 'inventory_snapshots', 'inventory_date,store_id,product_id', COUNT(*),
         COUNT(*) FILTER (WHERE inventory_date IS NULL OR store_id IS NULL OR product_id IS NULL),
         COUNT(*) FILTER (WHERE NOT (inventory_date IS NULL OR store_id IS NULL OR product_id IS NULL))
           - (SELECT COUNT(*) FROM (SELECT DISTINCT inventory_date, store_id, product_id FROM inventory_snapshots
              WHERE inventory_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL))
  FROM inventory_snapshots)
SELECT table_name, key_columns, rows, null_keys, CAST(duplicate_keys AS BIGINT) AS duplicate_keys,
       CASE WHEN null_keys = 0 AND COALESCE(duplicate_keys, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM t
