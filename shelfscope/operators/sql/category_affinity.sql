-- Pairs of level-2 categories bought in one transaction over 90 days, with frequency, value, share and strength.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
l AS (SELECT s.transaction_id, c.category_name, s.total_amount, ROW_NUMBER() OVER () AS line_id
      FROM s JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id AND c.category_level = 2),
pairs AS (SELECT a.category_name AS category_a, b.category_name AS category_b, a.total_amount + b.total_amount AS v
          FROM l a JOIN l b ON a.transaction_id = b.transaction_id AND a.category_name < b.category_name),
g AS (SELECT category_a, category_b, COUNT(*) AS pair_count, AVG(CAST(v AS DOUBLE)) AS avg_combined_value,
             COUNT(*) * 100.0 / (SELECT COUNT(DISTINCT transaction_id) FROM s) AS pct_of_transactions FROM pairs GROUP BY 1, 2 HAVING COUNT(*) >= 10)
SELECT *, CASE WHEN pair_count > 100 THEN 'Strong Affinity' WHEN pair_count > 50 THEN 'Moderate Affinity' WHEN pair_count > 20 THEN 'Weak Affinity'
               ELSE 'Rare Combination' END AS strength
FROM g ORDER BY pair_count DESC, category_a, category_b LIMIT 20
