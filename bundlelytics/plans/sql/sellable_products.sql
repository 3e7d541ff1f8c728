SELECT product_key, feed_id, product_id,
       COALESCE(visibility <> 'Not Visible Individually', FALSE) AS visible
FROM products
WHERE status = 1 AND client_status = 1 AND price > 0
