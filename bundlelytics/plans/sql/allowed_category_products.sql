WITH pc AS (
  SELECT client_id, product_key, UNNEST(category_ids) AS category_id FROM products
)
SELECT DISTINCT c.config_id, pc.product_key
FROM bundle_configs c
JOIN pc ON pc.client_id = c.client_id
WHERE pc.category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bundle_exclusions e
                  WHERE e.config_id = c.config_id AND e.category_id = pc.category_id)
