-- Active stores with the number of stores of any status in their region.
SELECT s.store_id, s.store_name, s.region, c.region_stores
FROM stores s JOIN (SELECT region, COUNT(*) AS region_stores FROM stores GROUP BY region) c USING (region)
WHERE s.status = 'Active'
