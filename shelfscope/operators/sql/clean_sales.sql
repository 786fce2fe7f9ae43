-- Silver sales: date from the UTC timestamp, dated lines with a positive total, exact repeats once.
SELECT DISTINCT transaction_id, CAST(sale_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date, sale_timestamp, store_id, customer_id,
       product_id, sku, quantity, unit_price, discount_amount, tax_amount, total_amount, payment_method, promotion_id, sales_associate_id,
       channel, return_flag, created_at
FROM sales_transactions
WHERE sale_timestamp IS NOT NULL AND total_amount > 0
