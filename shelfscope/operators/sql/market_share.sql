-- Quarter-to-date share of the outside market per level-2 category name.
WITH s AS (SELECT DISTINCT * FROM sales_transactions WHERE sale_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'),
c2 AS (SELECT category_id, category_name FROM categories WHERE category_level = 2),
sold AS (SELECT c2.category_name, SUM(s.total_amount) AS sales, COUNT(DISTINCT s.store_id) AS stores
         FROM s JOIN products p USING (product_id) JOIN c2 ON c2.category_id = p.category_id GROUP BY 1),
lp AS (SELECT c2.category_name, AVG(CAST(p.retail_price AS DOUBLE)) AS avg_list_price FROM products p JOIN c2 ON c2.category_id = p.category_id GROUP BY 1),
m AS (SELECT category_name, MAX(total_market) AS market_size FROM market_sizes WHERE quarter_start = DATE '2026-04-01' GROUP BY 1),
j AS (SELECT n.category_name, CAST(COALESCE(sold.sales, 0) AS DECIMAL(20,2)) AS sales, m.market_size, COALESCE(sold.stores, 0) AS stores, lp.avg_list_price
      FROM (SELECT DISTINCT category_name FROM c2) n JOIN m USING (category_name) LEFT JOIN sold USING (category_name) LEFT JOIN lp USING (category_name))
SELECT category_name, sales, market_size, CAST(sales AS DOUBLE) / NULLIF(CAST(market_size AS DOUBLE), 0) * 100 AS share_pct,
       CAST(market_size - sales AS DECIMAL(20,2)) AS remaining_opportunity, stores, avg_list_price,
       CASE WHEN CAST(sales AS DOUBLE) / CAST(market_size AS DOUBLE) * 100 >= 20 THEN 'Market Leader'
            WHEN CAST(sales AS DOUBLE) / CAST(market_size AS DOUBLE) * 100 >= 15 THEN 'Strong Position'
            WHEN CAST(sales AS DOUBLE) / CAST(market_size AS DOUBLE) * 100 >= 10 THEN 'Competitive'
            WHEN CAST(sales AS DOUBLE) / CAST(market_size AS DOUBLE) * 100 >= 5 THEN 'Growing' ELSE 'Emerging' END AS position,
       CASE WHEN CAST(sales AS DOUBLE) / CAST(market_size AS DOUBLE) * 100 < 10 THEN 'High Growth Potential'
            WHEN CAST(sales AS DOUBLE) / CAST(market_size AS DOUBLE) * 100 < 20 THEN 'Moderate Growth Potential' ELSE 'Market Defense Strategy' END AS stance
FROM j
