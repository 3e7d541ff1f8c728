WITH excl AS (
  SELECT DISTINCT product_key FROM bundle_exclusions WHERE config_id = 11 AND product_key IS NOT NULL
)
SELECT p.product_key,
       CAST(CASE WHEN p.special_price > 0 THEN p.special_price ELSE p.price END AS DECIMAL(12,4)) AS effective_price
FROM products p
WHERE p.feed_id = 101 AND p.status = 1 AND p.client_status = 1 AND p.price > 0
  AND p.product_key NOT IN (SELECT product_key FROM excl)
  AND EXISTS (SELECT 1 FROM bundle_items i JOIN bundles b ON b.bundle_id = i.bundle_id
              WHERE i.product_key = p.product_key AND b.config_id = 11 AND b.status = 1
                AND b.product_count < 4)
