-- Per customer segment: size and revenue with shares, spend, frequency, basket, recency, churn and strategy.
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
        FROM a JOIN customers c USING (customer_id)), g AS (SELECT customer_segment, COUNT(*) AS customers, CAST(SUM(total_spent) AS DECIMAL(20,2)) AS revenue,
             AVG(CAST(total_spent AS DOUBLE)) AS avg_spent, AVG(CAST(total_transactions AS DOUBLE)) AS avg_transactions,
             AVG(avg_transaction_value) AS avg_basket, AVG(CAST(r AS DOUBLE)) AS avg_recency,
             COUNT(*) FILTER (WHERE churn_risk = 'HIGH') AS high_churn FROM seg GROUP BY customer_segment)
SELECT customer_segment, customers, revenue, customers * 100.0 / SUM(customers) OVER () AS customer_share_pct,
       CAST(revenue AS DOUBLE) * 100.0 / SUM(CAST(revenue AS DOUBLE)) OVER () AS revenue_share_pct, avg_spent, avg_transactions,
       avg_basket, avg_recency, high_churn, high_churn * 100.0 / customers AS high_churn_pct,
       CASE WHEN customer_segment IN ('VIP_ACTIVE', 'HIGH_VALUE') THEN 'Retain & Grow' WHEN customer_segment = 'FREQUENT_BUYER' THEN 'Upsell Opportunity'
            WHEN customer_segment IN ('AT_RISK', 'DORMANT') THEN 'Win-Back Campaign' WHEN customer_segment = 'NEW_CUSTOMER' THEN 'Onboarding Focus'
            ELSE 'Standard Engagement' END AS strategy
FROM g
