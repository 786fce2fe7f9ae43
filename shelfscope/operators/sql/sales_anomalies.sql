-- Store-days whose revenue is at least three standard deviations from the store's previous 28 days.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date IS NOT NULL AND sale_date <= DATE '2026-06-30'),
sold AS (SELECT store_id, sale_date, CAST(SUM(total_amount) AS DOUBLE) AS revenue FROM s GROUP BY 1, 2),
days AS (SELECT store_id, CAST(UNNEST(GENERATE_SERIES(MIN(sale_date), DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS sale_date
         FROM sold GROUP BY store_id),
d AS (SELECT store_id, sale_date, COALESCE(revenue, 0) AS revenue FROM days LEFT JOIN sold USING (store_id, sale_date)),
w AS (SELECT *, AVG(revenue) OVER win AS baseline_mean, STDDEV_SAMP(revenue) OVER win AS baseline_std, COUNT(*) OVER win AS baseline_days
      FROM d WINDOW win AS (PARTITION BY store_id ORDER BY sale_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
z AS (SELECT *, (revenue - baseline_mean) / NULLIF(baseline_std, 0) AS z_score FROM w)
SELECT z.store_id, st.store_name, st.region, z.sale_date, z.revenue, z.baseline_mean, z.baseline_std, z.baseline_days, z.z_score,
       CASE WHEN z.z_score > 0 THEN 'SPIKE' ELSE 'DROP' END AS direction
FROM z LEFT JOIN stores st USING (store_id) WHERE z.baseline_days >= 14 AND ABS(z.z_score) >= 3
