-- Monthly revenue, profit, margin, stores and transactions for twelve months, against a year earlier.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date IS NOT NULL AND sale_date BETWEEN DATE '2024-07-01' AND DATE '2026-06-30'),
l AS (SELECT s.*, p.category_id, p.unit_cost, st.region, st.square_footage
      FROM s JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id JOIN stores st ON st.store_id = s.store_id),
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, SUM(total_amount) AS revenue,
             SUM(total_amount - unit_cost * quantity) AS profit, COUNT(DISTINCT store_id) AS stores,
             COUNT(DISTINCT transaction_id) AS transactions FROM l GROUP BY 1)
SELECT m.month, CAST(m.revenue AS DECIMAL(20,2)) AS revenue, CAST(m.profit AS DECIMAL(20,2)) AS profit,
       CAST(m.profit AS DOUBLE) / NULLIF(CAST(m.revenue AS DOUBLE), 0) * 100 AS margin_pct, m.stores, m.transactions,
       CAST(p.revenue AS DECIMAL(20,2)) AS prev_year_revenue,
       CASE WHEN p.revenue > 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) * 100 ELSE 0 END AS revenue_growth_pct,
       CASE WHEN p.profit > 0 THEN CAST(m.profit - p.profit AS DOUBLE) / CAST(p.profit AS DOUBLE) * 100 ELSE 0 END AS profit_growth_pct
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 12 MONTH WHERE m.month >= DATE '2025-07-01'
