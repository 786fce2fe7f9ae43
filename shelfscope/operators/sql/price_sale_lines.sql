-- Each distinct sales line priced from list price, promotion percentage and an 8% tax.
WITH l AS (SELECT DISTINCT * FROM sales_transactions),
b AS (SELECT l.transaction_id, l.product_id, l.quantity, l.promotion_id, p.retail_price AS list_price,
             p.retail_price * l.quantity AS subtotal, COALESCE(pr.discount_percentage, 0) AS pct
      FROM l JOIN products p USING (product_id) LEFT JOIN promotions pr ON pr.promotion_id = l.promotion_id)
SELECT transaction_id, product_id, quantity, promotion_id, list_price,
       CAST(ROUND(subtotal, 2) AS DECIMAL(20,2)) AS subtotal,
       CAST(ROUND(subtotal * pct / 100, 2) AS DECIMAL(20,2)) AS discount_amount,
       CAST(ROUND((subtotal - subtotal * pct / 100) * 0.08, 2) AS DECIMAL(20,2)) AS tax_amount,
       CAST(ROUND(subtotal - subtotal * pct / 100 + (subtotal - subtotal * pct / 100) * 0.08, 2) AS DECIMAL(20,2)) AS total_amount
FROM b
