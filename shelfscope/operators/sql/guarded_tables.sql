-- Lines and revenue per store and email as a store manager, an executive and a guest see them; a guest sees nothing.
WITH manager AS (SELECT DISTINCT store_id FROM store_access WHERE user_name = (SELECT MIN(user_name) FROM store_access)),
seen AS (
SELECT 'manager' AS reader, s.store_id, LEFT(c.email, 3) || '***' AS email, s.total_amount
FROM sales_transactions s JOIN manager USING (store_id) LEFT JOIN customers c ON s.customer_id = c.customer_id
UNION ALL
SELECT 'executive', s.store_id, c.email, s.total_amount
FROM sales_transactions s LEFT JOIN customers c ON s.customer_id = c.customer_id
)
SELECT reader, store_id, email, COUNT(*) AS lines, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM seen GROUP BY reader, store_id, email
