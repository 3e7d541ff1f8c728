SELECT product_key,
       CAST(CASE WHEN special_price > 0 THEN special_price ELSE COALESCE(price, 0) END AS DECIMAL(12,4)) AS effective_price
FROM products
