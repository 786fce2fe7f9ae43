-- Per preferred store and loyalty tier: segmented customers, spend, activity and churn exposure.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2026-06-30' - INTERVAL 365 DAY AND DATE '2026-06-30'),
a AS (SELECT customer_id, COUNT(DISTINCT transaction_id) AS total_transactions, SUM(total_amount) AS total_spent,
             AVG(CAST(total_amount AS DOUBLE)) AS avg_transaction_value,
             CAST(DATE '2026-06-30' - MAX(sale_date) AS INTEGER) AS r FROM s GROUP BY customer_id),
seg AS (SELECT c.customer_id, c.loyalty_tier, c.preferred_store_id, a.*  EXCLUDE (customer_id),
               CASE WHEN total_spent >= 1000 AND r <= 30 THEN 'VIP_ACTIVE' WHEN total_spent >= 500 AND r <= 60 THEN 'HIGH_VALUE'
                    WHEN total_transactions >= 10 AND r <= 90 THEN 'FREQUENT_BUYER' WHEN r > 180 THEN 'AT_RISK' WHEN r > 90 THEN 'DORMANT'
                    WHEN total_transactions <= 2 THEN 'NEW_CUSTOMER' ELSE 'REGULAR' END AS customer_segment,
               CASE WHEN r > 180 THEN 'HIGH' WHEN r > 90 THEN 'MEDIUM' ELSE 'LOW' END AS churn_risk
        FROM a JOIN customers c USING (customer_id))
SELECT preferred_store_id AS store_id, loyalty_tier, COUNT(*) AS customers, AVG(CAST(total_spent AS DOUBLE)) AS avg_total_spent,
       AVG(CAST(total_transactions AS DOUBLE)) AS avg_transactions, AVG(avg_transaction_value) AS avg_line_value,
       COUNT(*) FILTER (WHERE churn_risk = 'HIGH') AS high_churn_customers, COUNT(*) FILTER (WHERE r <= 30) AS active_30d
FROM seg WHERE preferred_store_id IS NOT NULL GROUP BY 1, 2
