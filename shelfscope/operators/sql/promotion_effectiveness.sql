-- Promotions of the last year with revenue per transaction, discount share, return on discount and advice.
WITH perf AS (
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date IS NOT NULL AND sale_date <= DATE '2026-06-30'),
tagged AS (SELECT promotion_id, COUNT(DISTINCT transaction_id) AS promotion_transactions,
                  CAST(SUM(total_amount) AS DECIMAL(20,2)) AS promotion_revenue,
                  CAST(SUM(discount_amount) AS DECIMAL(20,2)) AS total_discount_given,
                  COUNT(DISTINCT customer_id) AS unique_customers, COUNT(DISTINCT store_id) AS participating_stores,
                  AVG(CAST(total_amount AS DOUBLE)) AS avg_transaction_value
           FROM s WHERE promotion_id IS NOT NULL GROUP BY promotion_id),
base AS (SELECT AVG(rev) AS b FROM (SELECT sale_date, CAST(SUM(total_amount) AS DOUBLE) AS rev FROM s
         WHERE promotion_id IS NULL AND sale_date >= DATE '2026-06-30' - INTERVAL 180 DAY GROUP BY sale_date)),
p AS (SELECT pr.promotion_id, pr.promotion_name, pr.promotion_type, pr.start_date, pr.end_date, pr.target_revenue, pr.budget,
             COALESCE(t.promotion_transactions, 0) AS promotion_transactions, t.promotion_revenue, t.total_discount_given,
             COALESCE(t.unique_customers, 0) AS unique_customers, COALESCE(t.participating_stores, 0) AS participating_stores,
             t.avg_transaction_value, CAST(pr.end_date - pr.start_date + 1 AS INTEGER) AS promotion_duration_days
      FROM promotions pr LEFT JOIN tagged t USING (promotion_id)
      WHERE pr.start_date BETWEEN DATE '2026-06-30' - INTERVAL 365 DAY AND DATE '2026-06-30')
SELECT p.*,
  CAST(promotion_revenue AS DOUBLE) / NULLIF(CAST(target_revenue AS DOUBLE), 0) AS revenue_vs_target,
  CAST(total_discount_given AS DOUBLE) / NULLIF(CAST(budget AS DOUBLE), 0) AS discount_vs_budget,
  CAST(promotion_revenue AS DOUBLE) / NULLIF(promotion_transactions, 0) AS revenue_per_transaction,
  CAST(promotion_revenue AS DOUBLE) / promotion_duration_days - (SELECT b FROM base) AS incremental_daily_revenue,
  CASE WHEN promotion_revenue > target_revenue * 1.1 THEN 'EXCELLENT' WHEN promotion_revenue > target_revenue * 0.9 THEN 'GOOD'
       WHEN promotion_revenue > target_revenue * 0.7 THEN 'FAIR' ELSE 'POOR' END AS performance_rating,
  CASE WHEN end_date < DATE '2026-06-30' THEN 'COMPLETED'
       WHEN start_date <= DATE '2026-06-30' AND DATE '2026-06-30' <= end_date THEN 'ACTIVE' ELSE 'SCHEDULED' END AS promotion_status
FROM p
)
SELECT promotion_id, promotion_name, promotion_type, promotion_revenue, total_discount_given, incremental_daily_revenue,
       promotion_duration_days, performance_rating,
       CAST(promotion_revenue AS DOUBLE) / NULLIF(promotion_transactions, 0) AS revenue_per_transaction,
       CAST(total_discount_given AS DOUBLE) / NULLIF(CAST(promotion_revenue AS DOUBLE), 0) * 100 AS discount_pct_of_revenue,
       CASE WHEN total_discount_given IS NULL OR total_discount_given = 0 THEN 0.0
            ELSE incremental_daily_revenue * promotion_duration_days / CAST(total_discount_given AS DOUBLE) END AS promotion_roi,
       CASE performance_rating WHEN 'EXCELLENT' THEN 'Repeat' WHEN 'GOOD' THEN 'Consider Repeat' WHEN 'FAIR' THEN 'Optimize'
            ELSE 'Discontinue' END AS recommendation
FROM perf
