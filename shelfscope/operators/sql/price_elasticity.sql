-- Slope of ln(units) against ln(price) over the last 52 full weeks, per product with enough weeks and price spread.
WITH lines AS (SELECT DISTINCT * FROM sales_transactions
               WHERE sale_date BETWEEN DATE '2025-06-30' AND DATE '2026-06-28' AND quantity > 0 AND total_amount > 0),
weekly AS (SELECT product_id, date_trunc('week', sale_date) AS week, SUM(quantity) AS units,
                  CAST(SUM(total_amount) AS DOUBLE) / SUM(quantity) AS price
           FROM lines GROUP BY ALL),
fitted AS (SELECT product_id, COUNT(*) AS weeks, ROUND(REGR_SLOPE(LN(units), LN(price)), 6) AS elasticity
           FROM weekly GROUP BY product_id HAVING COUNT(*) >= 8 AND MAX(price) >= 1.05 * MIN(price))
SELECT *, CASE WHEN elasticity <= -1 THEN 'Elastic' ELSE 'Inelastic' END AS response FROM fitted
