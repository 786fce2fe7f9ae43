-- Customer extract as an analyst sees it: the first three characters of the email and a mask.
SELECT customer_id, first_name, last_name, CASE WHEN email IS NULL THEN NULL ELSE substr(email, 1, 3) || '***' END AS email,
       loyalty_tier, preferred_store_id FROM customers
