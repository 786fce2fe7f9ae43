-- Per customer who bought in the last year: spend, frequency, recency, breadth, segment and churn risk.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2026-06-30' - INTERVAL 365 DAY AND DATE '2026-06-30'),
a AS (SELECT s.customer_id, COUNT(DISTINCT transaction_id) AS total_transactions,
             CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_spent, AVG(CAST(total_amount AS DOUBLE)) AS avg_transaction_value,
             MIN(sale_date) AS first_purchase_date, MAX(sale_date) AS last_purchase_date,
             COUNT(DISTINCT sale_date) AS active_days, COUNT(DISTINCT store_id) AS stores_visited,
             COUNT(DISTINCT p.category_id) AS categories_purchased
      FROM s LEFT JOIN products p USING (product_id) GROUP BY s.customer_id),
b AS (SELECT c.customer_id, c.first_name, c.last_name, c.email, c.loyalty_tier, c.preferred_store_id, a.*  EXCLUDE (customer_id),
             CAST(DATE '2026-06-30' - last_purchase_date AS INTEGER) AS days_since_last_purchase,
             CAST(last_purchase_date - first_purchase_date AS INTEGER) AS customer_lifetime_days
      FROM customers c JOIN a USING (customer_id))
SELECT *,
  CASE WHEN total_spent >= 1000 AND days_since_last_purchase <= 30 THEN 'VIP_ACTIVE'
       WHEN total_spent >= 500 AND days_since_last_purchase <= 60 THEN 'HIGH_VALUE'
       WHEN total_transactions >= 10 AND days_since_last_purchase <= 90 THEN 'FREQUENT_BUYER'
       WHEN days_since_last_purchase > 180 THEN 'AT_RISK'
       WHEN days_since_last_purchase > 90 THEN 'DORMANT'
       WHEN total_transactions <= 2 THEN 'NEW_CUSTOMER' ELSE 'REGULAR' END AS customer_segment,
  CASE WHEN days_since_last_purchase > 180 THEN 'HIGH' WHEN days_since_last_purchase > 90 THEN 'MEDIUM' ELSE 'LOW' END AS churn_risk,
  CASE WHEN customer_lifetime_days > 0 THEN CAST(total_spent AS DOUBLE) / customer_lifetime_days * 365 END AS annual_value,
  CAST(total_transactions AS DOUBLE) / active_days AS purchase_frequency
FROM b
