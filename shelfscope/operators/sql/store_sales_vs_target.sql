-- Today, week-to-date and month-to-date revenue per store against the whole period's target.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'),
periods AS (SELECT * FROM (VALUES ('Today', DATE '2026-06-30', 1), ('This Week', DATE '2026-06-29', 7),
                                  ('This Month', DATE '2026-06-01', 30)) v(period, start_date, mult)),
r AS (SELECT st.store_id, p.period, p.mult,
             CASE WHEN st.square_footage > 12000 THEN 15000 WHEN st.square_footage > 8000 THEN 10000 ELSE 6000 END AS daily,
             CAST(COALESCE(SUM(s.total_amount), 0) AS DECIMAL(20,2)) AS revenue, COUNT(DISTINCT s.transaction_id) AS transactions
      FROM stores st CROSS JOIN periods p LEFT JOIN s ON s.store_id = st.store_id AND s.sale_date >= p.start_date
      GROUP BY st.store_id, p.period, p.mult, st.square_footage)
SELECT store_id, period, revenue, transactions, CAST(daily * mult AS INTEGER) AS target,
       CAST(revenue AS DOUBLE) / (daily * mult) AS attainment,
       CASE WHEN CAST(revenue AS DOUBLE) / (daily * mult) >= 1.1 THEN 'Excellent'
            WHEN CAST(revenue AS DOUBLE) / (daily * mult) >= 1.0 THEN 'On Target'
            WHEN CAST(revenue AS DOUBLE) / (daily * mult) >= 0.9 THEN 'Close' ELSE 'Below Target' END AS status
FROM r
