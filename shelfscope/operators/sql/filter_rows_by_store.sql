-- Sales lines visible to the first store manager by name in the access table.
SELECT s.* FROM sales_transactions s
WHERE s.store_id IN (SELECT store_id FROM store_access WHERE user_name = (SELECT MIN(user_name) FROM store_access))
