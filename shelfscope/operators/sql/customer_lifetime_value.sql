-- All-time spend per customer with purchase span, daily value and one-year projection.
WITH s AS (SELECT DISTINCT * FROM sales_transactions
           WHERE sale_date IS NOT NULL AND sale_date <= DATE '2026-06-30' AND customer_id IS NOT NULL),
a AS (SELECT customer_id, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_spent, MIN(sale_date) AS first_purchase_date,
             MAX(sale_date) AS last_purchase_date FROM s GROUP BY customer_id)
SELECT customer_id, total_spent, first_purchase_date, last_purchase_date,
       CAST(last_purchase_date - first_purchase_date AS INTEGER) AS customer_days,
       CASE WHEN last_purchase_date > first_purchase_date
            THEN CAST(total_spent AS DOUBLE) / (last_purchase_date - first_purchase_date) END AS daily_value,
       CASE WHEN last_purchase_date > first_purchase_date
            THEN CAST(total_spent AS DOUBLE) / (last_purchase_date - first_purchase_date) * 365 END AS projected_clv
FROM a
