SELECT c.config_id, p.product_key
FROM bundle_configs c
JOIN products p ON p.client_id = c.client_id
WHERE (c.allow_configurable = 0 AND lower(p.product_type) = 'simple')
   OR (c.allow_configurable = 1 AND lower(p.product_type) IN ('simple', 'configurable'))
