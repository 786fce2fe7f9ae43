-- Supplier concentration per level-2 category and revenue exposure per supplier country.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
rev AS (SELECT product_id, SUM(total_amount) AS r FROM s GROUP BY 1),
pp AS (SELECT p.product_id, p.supplier_id, rev.r FROM products p JOIN rev USING (product_id)),
c2 AS (SELECT category_id, category_name FROM categories WHERE category_level = 2),
per AS (SELECT p.category_id, c2.category_name, p.supplier_id, COUNT(*) AS n FROM products p JOIN c2 USING (category_id) GROUP BY ALL),
conc AS (SELECT category_id, category_name, MAX(n) AS mx, SUM(n) AS total, COUNT(supplier_id) AS suppliers FROM per GROUP BY 1, 2),
geo AS (SELECT su.country, COUNT(*) AS n, COALESCE(SUM(x.r), 0) AS exposure FROM suppliers su
        LEFT JOIN (SELECT supplier_id, SUM(r) AS r FROM pp GROUP BY 1) x ON x.supplier_id = su.supplier_id
        WHERE su.country IS NOT NULL GROUP BY 1)
SELECT 'Supplier Concentration' AS risk_type, category_id AS risk_key, category_name AS risk_area,
       suppliers || ' suppliers for ' || total || ' products' AS risk_detail, mx * 100.0 / total AS risk_metric,
       CASE WHEN mx * 100.0 / total > 70 THEN 'High Risk' WHEN mx * 100.0 / total > 50 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level,
       CASE WHEN mx * 100.0 / total > 70 THEN 'Diversify supplier base' WHEN mx * 100.0 / total > 50 THEN 'Monitor concentration'
            ELSE 'Continue monitoring' END AS recommendation
FROM conc
UNION ALL
SELECT 'Geographic Concentration', country, country, n || ' suppliers, $' || CAST(ROUND(exposure, 0) AS DECIMAL(38,0)) || ' revenue exposure',
       CAST(exposure AS DOUBLE),
       CASE WHEN exposure > 100000 THEN 'High Risk' WHEN exposure > 50000 THEN 'Medium Risk' ELSE 'Low Risk' END,
       CASE WHEN exposure > 100000 THEN 'Diversify geographic sourcing' WHEN exposure > 50000 THEN 'Monitor geopolitical risks'
            ELSE 'Continue monitoring' END
FROM geo
