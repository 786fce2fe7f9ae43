-- Per product over 90 days: selling price against list, margin, discount depth, volatility and positioning.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
a AS (SELECT s.product_id, AVG(CAST(total_amount AS DOUBLE) / quantity) AS avg_selling_price,
             STDDEV_SAMP(CAST(total_amount AS DOUBLE) / quantity) AS sd, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, SUM(CASE WHEN discount_amount > 0 THEN quantity ELSE 0 END) AS du,
             SUM(discount_amount) AS disc
      FROM s WHERE quantity <> 0 GROUP BY s.product_id)
SELECT a.product_id, p.retail_price AS list_price, a.avg_selling_price, CAST(p.retail_price AS DOUBLE) - a.avg_selling_price AS price_gap,
       (CAST(p.retail_price AS DOUBLE) - a.avg_selling_price) / NULLIF(CAST(p.retail_price AS DOUBLE), 0) * 100 AS price_gap_pct,
       (a.avg_selling_price - CAST(p.unit_cost AS DOUBLE)) / NULLIF(a.avg_selling_price, 0) * 100 AS margin_pct, units, revenue,
       CAST(du AS DOUBLE) / NULLIF(units, 0) * 100 AS discounted_units_pct,
       CAST(disc AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) * 100 AS discount_pct_of_revenue,
       CASE WHEN sd / NULLIF(a.avg_selling_price, 0) > 0.15 THEN 'High Volatility' WHEN sd / NULLIF(a.avg_selling_price, 0) > 0.05 THEN 'Medium Volatility'
            ELSE 'Stable Pricing' END AS volatility,
       CASE WHEN a.avg_selling_price > CAST(p.retail_price AS DOUBLE) * 1.05 THEN 'Underpriced'
            WHEN a.avg_selling_price < CAST(p.retail_price AS DOUBLE) * 0.95 THEN 'Overpriced' ELSE 'Optimal' END AS positioning
FROM a JOIN products p USING (product_id)
