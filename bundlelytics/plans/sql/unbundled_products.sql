SELECT p.product_key FROM products p
WHERE p.feed_id = 101
  AND p.product_key NOT IN (SELECT i.product_key FROM bundle_items i
                            JOIN bundles b ON b.bundle_id = i.bundle_id WHERE b.config_id = 11)
