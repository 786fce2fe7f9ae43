-- Customers and mean spend per customer segment (last year's buyers).
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2026-06-30' - INTERVAL 365 DAY AND DATE '2026-06-30'),
a AS (SELECT customer_id, COUNT(DISTINCT transaction_id) AS n, SUM(total_amount) AS spent,
             CAST(DATE '2026-06-30' - MAX(sale_date) AS INTEGER) AS r FROM s GROUP BY customer_id),
b AS (SELECT a.* FROM a JOIN customers c USING (customer_id))
SELECT CASE WHEN spent >= 1000 AND r <= 30 THEN 'VIP_ACTIVE' WHEN spent >= 500 AND r <= 60 THEN 'HIGH_VALUE'
            WHEN n >= 10 AND r <= 90 THEN 'FREQUENT_BUYER' WHEN r > 180 THEN 'AT_RISK' WHEN r > 90 THEN 'DORMANT'
            WHEN n <= 2 THEN 'NEW_CUSTOMER' ELSE 'REGULAR' END AS customer_segment,
       COUNT(*) AS customers, AVG(CAST(spent AS DOUBLE)) AS avg_spent
FROM b GROUP BY 1
