-- Per store over eight weeks: weekly receipts and deliveries, lead time, on-time rate and transfers.
WITH inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date BETWEEN DATE '2026-06-30' - INTERVAL 56 DAY AND DATE '2026-06-30'),
x AS (SELECT i.*, su.lead_time_days FROM inv i JOIN products p USING (product_id) LEFT JOIN suppliers su ON su.supplier_id = p.supplier_id),
g AS (SELECT store_id, CAST(date_trunc('week', inventory_date) AS DATE) AS wk, lead_time_days,
             SUM(COALESCE(received_quantity, 0)) AS received, COUNT(*) FILTER (WHERE COALESCE(received_quantity, 0) > 0) AS deliveries,
             COUNT(*) FILTER (WHERE COALESCE(received_quantity, 0) > 0 AND COALESCE(inventory_date - ordered_date <= lead_time_days, false)) AS on_time,
             SUM(transferred_in) AS tin, SUM(transferred_out) AS tout
      FROM x GROUP BY 1, 2, 3),
o AS (SELECT store_id, AVG(CAST(received AS DOUBLE)) AS avg_weekly_receipts, AVG(CAST(deliveries AS DOUBLE)) AS avg_weekly_deliveries,
             AVG(CAST(lead_time_days AS DOUBLE)) AS avg_lead_time, SUM(on_time) * 100.0 / NULLIF(SUM(deliveries), 0) AS on_time_pct,
             CAST(COALESCE(SUM(tin), 0) AS BIGINT) AS transfers_in, CAST(COALESCE(SUM(tout), 0) AS BIGINT) AS transfers_out FROM g GROUP BY 1)
SELECT *, transfers_in - transfers_out AS net_transfers,
       CASE WHEN on_time_pct >= 95 THEN 'Excellent' WHEN on_time_pct >= 90 THEN 'Good' WHEN on_time_pct >= 85 THEN 'Fair' ELSE 'Poor' END AS rating
FROM o
