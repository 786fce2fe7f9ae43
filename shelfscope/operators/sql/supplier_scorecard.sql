-- Per supplier over 90 days: receipts, on-time delivery, returns and margin, combined into a score.
WITH inv AS (SELECT DISTINCT * FROM inventory_snapshots WHERE inventory_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-06-30' - INTERVAL 90 DAY AND DATE '2026-06-30'),
r AS (SELECT p.supplier_id, CAST(SUM(i.received_quantity) AS BIGINT) AS units_received, COUNT(*) FILTER (WHERE i.received_quantity > 0) AS deliveries,
             COUNT(*) FILTER (WHERE i.received_quantity > 0 AND COALESCE(i.inventory_date - i.ordered_date <= su.lead_time_days, false)) AS on_time
      FROM inv i JOIN products p USING (product_id) JOIN suppliers su ON su.supplier_id = p.supplier_id GROUP BY 1),
l AS (SELECT p.supplier_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE s.return_flag) AS returns,
             AVG(CASE WHEN s.total_amount <> 0 THEN CAST((s.total_amount - p.unit_cost * s.quantity) / s.total_amount * 100 AS DOUBLE) END) AS margin
      FROM s JOIN products p USING (product_id) GROUP BY 1),
n AS (SELECT supplier_id, COUNT(*) AS products FROM products GROUP BY 1),
b AS (SELECT su.supplier_id, su.supplier_name, COALESCE(n.products, 0) AS products, su.lead_time_days, su.performance_rating, r.units_received,
             COALESCE(r.deliveries, 0) AS deliveries, COALESCE(r.on_time * 100.0 / NULLIF(r.deliveries, 0), 0) AS on_time_pct,
             COALESCE(l.returns * 100.0 / NULLIF(l.lines, 0), 0) AS returns_pct, COALESCE(l.margin, 0) AS margin_pct
      FROM suppliers su LEFT JOIN n USING (supplier_id) LEFT JOIN r USING (supplier_id) LEFT JOIN l USING (supplier_id)),
c AS (SELECT *, CASE WHEN performance_rating IS NOT NULL AND lead_time_days IS NOT NULL THEN
             CAST(performance_rating AS DOUBLE) * 6 + on_time_pct * 0.3 + CASE WHEN returns_pct < 5 THEN 20 ELSE 20 - 2 * returns_pct END
             + CASE WHEN lead_time_days <= 14 THEN 20 ELSE 34 - lead_time_days END END AS score FROM b)
SELECT *, CASE WHEN score >= 80 THEN 'Preferred' WHEN score >= 60 THEN 'Approved' ELSE 'Under Review' END AS status FROM c
