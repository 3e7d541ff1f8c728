SELECT c.config_id, p.product_key
FROM bundle_configs c
JOIN products p ON p.client_id = c.client_id
WHERE NOT EXISTS (SELECT 1 FROM bundle_exclusions e
                  WHERE e.config_id = c.config_id AND e.product_key = p.product_key)
