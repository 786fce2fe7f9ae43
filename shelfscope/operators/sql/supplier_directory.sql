-- Suppliers with rating, lead time, terms and active status.
SELECT supplier_id, supplier_name, performance_rating, lead_time_days, payment_terms,
       CASE WHEN is_active THEN 'Active' ELSE 'Inactive' END AS status
FROM suppliers
