-- Change in daily revenue of the stores a promotion was limited to, against all other stores.
WITH tests AS (SELECT *, end_date - start_date + 1 AS n FROM promotions
               WHERE end_date <= DATE '2026-06-30' AND lower(trim(applicable_stores)) <> 'all'),
sales AS (SELECT DISTINCT * FROM sales_transactions),
periods AS (
  SELECT p.promotion_id, s.store_id, p.n,
         list_contains(list_transform(string_split(p.applicable_stores, ','), lambda x: trim(x)), s.store_id) AS test,
         SUM(total_amount) FILTER (sale_date >= start_date) AS during,
         SUM(total_amount) FILTER (sale_date < start_date) AS before
  FROM tests p CROSS JOIN stores s
  JOIN sales l ON l.store_id = s.store_id AND l.sale_date BETWEEN p.start_date - CAST(p.n AS INTEGER) AND p.end_date
  GROUP BY ALL),
changes AS (SELECT promotion_id, test, CAST(during - before AS DOUBLE) / n AS change
            FROM periods WHERE during IS NOT NULL AND before IS NOT NULL),
sides AS (SELECT promotion_id,
                 COUNT(*) FILTER (test) AS test_stores, COUNT(*) FILTER (NOT test) AS control_stores,
                 AVG(change) FILTER (test) AS test_change, AVG(change) FILTER (NOT test) AS control_change,
                 VAR_SAMP(change) FILTER (test) AS v1, VAR_SAMP(change) FILTER (NOT test) AS v2
          FROM changes GROUP BY promotion_id),
compared AS (SELECT *, test_change - control_change AS lift,
                    (test_change - control_change) / NULLIF(SQRT(v1 / test_stores + v2 / control_stores), 0) AS t_value
             FROM sides WHERE test_stores >= 2 AND control_stores >= 2)
SELECT promotion_id, test_stores, control_stores, test_change, control_change, lift, t_value,
       COALESCE(ABS(t_value) >= 1.96, FALSE) AS significant
FROM compared
