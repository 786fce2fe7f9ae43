-- Each customer's baskets in time order with gaps and store and channel switches.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date IS NOT NULL AND sale_date <= DATE '2026-06-30' AND customer_id IS NOT NULL),
l AS (SELECT s.*, c.category_name FROM s LEFT JOIN products p USING (product_id) LEFT JOIN categories c ON c.category_id = p.category_id),
b AS (SELECT customer_id, transaction_id, MIN(sale_timestamp) AS basket_time, MIN(sale_date) AS sale_date, MIN(store_id) AS store_id,
             MIN(channel) AS channel, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS basket_value,
             list_sort(list_distinct(list(category_name))) AS categories
      FROM l GROUP BY customer_id, transaction_id),
w AS (SELECT *, ROW_NUMBER() OVER win AS step, LAG(sale_date) OVER win AS prev_date, LAG(store_id) OVER win AS prev_store,
             LAG(channel) OVER win AS prev_channel FROM b WINDOW win AS (PARTITION BY customer_id ORDER BY basket_time, transaction_id))
SELECT customer_id, CAST(step AS INTEGER) AS step, transaction_id, basket_time, sale_date, store_id, channel, basket_value, categories,
       CAST(sale_date - prev_date AS INTEGER) AS days_since_previous,
       COALESCE(prev_store IS NOT NULL AND prev_store <> store_id, false) AS store_switch,
       COALESCE(prev_channel IS NOT NULL AND prev_channel <> channel, false) AS channel_switch
FROM w
