-- Naive weekly forecast back-test per store and product over twelve weeks.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 84 DAY AND DATE '2026-06-30'),
w AS (SELECT store_id, product_id, CAST(date_trunc('week', sale_date) AS DATE) AS week, SUM(quantity) AS actual FROM s GROUP BY 1, 2, 3),
f AS (SELECT *, LAG(actual) OVER (PARTITION BY store_id, product_id ORDER BY week) AS forecast FROM w)
SELECT store_id, product_id, COUNT(*) AS periods, AVG(CAST(actual AS DOUBLE)) AS avg_actual, AVG(CAST(forecast AS DOUBLE)) AS avg_forecast,
       AVG(CAST(ABS(actual - forecast) AS DOUBLE)) AS mae, AVG(CAST(ABS(actual - forecast) AS DOUBLE) / NULLIF(forecast, 0) * 100) AS mape,
       CASE WHEN AVG(CAST(ABS(actual - forecast) AS DOUBLE) / NULLIF(forecast, 0) * 100) <= 20 THEN 'Excellent'
            WHEN AVG(CAST(ABS(actual - forecast) AS DOUBLE) / NULLIF(forecast, 0) * 100) <= 30 THEN 'Good'
            WHEN AVG(CAST(ABS(actual - forecast) AS DOUBLE) / NULLIF(forecast, 0) * 100) <= 50 THEN 'Fair' ELSE 'Poor' END AS accuracy
FROM f WHERE forecast IS NOT NULL GROUP BY store_id, product_id HAVING COUNT(*) >= 4
