-- Customers by month of their first purchase, and how many of them buy in each later month.
WITH lines AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date <= DATE '2026-06-30' AND customer_id IS NOT NULL),
firsts AS (SELECT customer_id, CAST(date_trunc('month', MIN(sale_date)) AS DATE) AS cohort_month FROM lines GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month, DATE '2026-06-01') + 1)) AS months_since
         FROM sizes),
seen AS (SELECT cohort_month, date_diff('month', cohort_month, sale_date) AS months_since,
                COUNT(DISTINCT customer_id) AS active, SUM(total_amount) AS revenue
         FROM lines JOIN firsts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, COALESCE(active, 0) AS active_customers,
       100.0 * COALESCE(active, 0) / cohort_size AS retention_pct, COALESCE(revenue, 0) AS revenue
FROM grid LEFT JOIN seen USING (cohort_month, months_since)
