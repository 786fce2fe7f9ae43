-- Revenue, gross profit, margin and selling stores: month to date, previous month and year to date.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date IS NOT NULL AND sale_date <= DATE '2026-06-30'),
l AS (SELECT s.*, p.category_id, p.unit_cost, st.region, st.square_footage
      FROM s JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id JOIN stores st ON st.store_id = s.store_id),
a AS (SELECT
  CAST(SUM(total_amount) FILTER (WHERE sale_date >= DATE '2026-06-01') AS DOUBLE) AS rev_mtd,
  CAST(SUM(total_amount) FILTER (WHERE sale_date >= DATE '2026-05-01' AND sale_date < DATE '2026-06-01') AS DOUBLE) AS rev_pm,
  CAST(SUM(total_amount) FILTER (WHERE sale_date >= DATE '2026-01-01') AS DOUBLE) AS rev_ytd,
  CAST(SUM(total_amount - unit_cost * quantity) FILTER (WHERE sale_date >= DATE '2026-06-01') AS DOUBLE) AS gp_mtd,
  CAST(SUM(total_amount - unit_cost * quantity) FILTER (WHERE sale_date >= DATE '2026-05-01' AND sale_date < DATE '2026-06-01') AS DOUBLE) AS gp_pm,
  CAST(SUM(total_amount - unit_cost * quantity) FILTER (WHERE sale_date >= DATE '2026-01-01') AS DOUBLE) AS gp_ytd,
  CAST(COUNT(DISTINCT store_id) FILTER (WHERE sale_date >= DATE '2026-06-01') AS DOUBLE) AS stores
  FROM l)
SELECT 'Revenue' AS kpi, rev_mtd AS mtd_value, rev_pm AS prev_month_value,
       CASE WHEN rev_pm > 0 THEN (rev_mtd - rev_pm) / rev_pm * 100 ELSE 0 END AS change, rev_ytd AS ytd_value FROM a
UNION ALL SELECT 'Gross Profit', gp_mtd, gp_pm, CASE WHEN gp_pm > 0 THEN (gp_mtd - gp_pm) / gp_pm * 100 ELSE 0 END, gp_ytd FROM a
UNION ALL SELECT 'Profit Margin', gp_mtd / NULLIF(rev_mtd, 0) * 100, gp_pm / NULLIF(rev_pm, 0) * 100,
       gp_mtd / NULLIF(rev_mtd, 0) * 100 - gp_pm / NULLIF(rev_pm, 0) * 100, gp_ytd / NULLIF(rev_ytd, 0) * 100 FROM a
UNION ALL SELECT 'Active Stores', stores, stores, 0, stores FROM a
