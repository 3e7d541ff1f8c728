WITH heads AS (
  SELECT bundle_id AS source_bundle_id,
         (SELECT GREATEST((SELECT MAX(bundle_id) FROM bundles), (SELECT MAX(bundle_id) FROM bundle_items)))
           + ROW_NUMBER() OVER (ORDER BY bundle_id) AS bundle_id,
         12 AS config_id, bundle_type, product_count, purchase_count, 1 AS status
  FROM bundles WHERE config_id = 11 AND status = 1
), remap AS (
  SELECT DISTINCT s.bundle_id AS source_bundle_id, t.product_key
  FROM bundles s
  JOIN bundle_items i ON i.bundle_id = s.bundle_id
  JOIN products p ON p.product_key = i.product_key
  JOIN products t ON t.product_id = p.product_id AND t.feed_id = 102
  WHERE s.config_id = 11 AND s.status = 1
)
SELECT source_bundle_id, CAST(bundle_id AS BIGINT) AS bundle_id, CAST(config_id AS BIGINT) AS config_id,
       bundle_type, product_count, purchase_count, CAST(status AS INTEGER) AS status
FROM heads
